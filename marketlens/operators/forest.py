"""Random-forest regression: bootstrap samples, all features at every split, full depth.

Feature values are binned by candidate cuts, each in a small whole number. As
long as a node has more rows than a task should hold, Spark tallies its bins
over all tasks and the best split follows from the tallies. Then the rows are
dealt out by tree and node, and each such group grows its part of the tree.
Both ways find the same splits, so the size of the groups doesn't change a tree.

A row's number of draws in a tree depends only on its key and the tree, so an
out-of-bag score takes exactly the trees that did not draw a row. The trees
are a table; scoring deals out blocks of rows and slices of trees.
"""

from __future__ import annotations

import itertools
import math
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators.stats import variance
from marketlens.operators.trees import Tree, add_shuffled, best_split, draws, graft, grow, histogram, leaf_values, route
from marketlens.params import DEFAULT_MODEL, ModelParams
from marketlens.session import materialize

TREE_SCHEMA = "tree int, num_nodes int, depth int, feature binary, cut binary, left binary, value binary"
NODES = ("feature", "cut", "left", "value")
#: Nodes in a slice of trees, and rows in a block, that one task scores.
SLICE_NODES, BLOCK_ROWS = 3_000_000, 50_000
#: Rows whose changes under shuffles are sent together.
CHUNK = 500


def prepare(df: DataFrame, features: Sequence[str], label: str = "sales",
            key: str = "geoid", carry: Sequence[str] = ("split",)) -> DataFrame:
    """(key, label, carried columns, xs array), cached for repeated use."""
    xs = F.array(*[F.col(f).cast("double") for f in features])
    kept = [c for c in carry if c in df.columns]
    return df.select(key, F.col(label).cast("double").alias(label), *kept, xs.alias("xs")).cache()


_SIZE = re.compile(r"^\s*(\d+)\s*([kmgt]?)b?\s*$", re.IGNORECASE)
_MB_PER_UNIT = {"": 1 / 2 ** 20, "k": 1 / 1024, "m": 1, "g": 1024, "t": 1024 ** 2}


def heap_mb(spark: SparkSession) -> int:
    """JVM heap (MB) of the process that runs the tasks: the driver in local mode."""
    conf = spark.sparkContext.getConf()
    key = "spark.driver.memory" if spark.sparkContext.master.startswith("local") \
        else "spark.executor.memory"
    match = _SIZE.match(conf.get(key, "1g"))
    if not match:
        return 1024
    return int(int(match.group(1)) * _MB_PER_UNIT[match.group(2).lower()])


def fit_memory(spark: SparkSession, params: ModelParams, concurrent: int) -> int:
    """Memory (MB) for the rows or tallies of one task when ``concurrent`` tasks run at once.

    The budget (``params.fit_memory_mb``, or an eighth of the heap) is shared
    by the concurrent tasks, and each share stays within 4 MB to 256 MB.
    """
    budget = params.fit_memory_mb or heap_mb(spark) // 8
    return int(min(256, max(4, budget // max(1, concurrent))))


def _tasks(spark: SparkSession) -> int:
    return 2 * spark.sparkContext.defaultParallelism


# ---------------------------------------------------------------- bins

def candidate_cuts(rows: DataFrame, count: int, bins: int) -> list[np.ndarray]:
    """For each of the features in ``xs``, at most ``bins - 1`` cuts between its values.

    A feature of few different values has a cut between any two; else the
    values are parted into ranges of about equal numbers of rows.
    """
    values = rows.select(F.posexplode("xs").alias("j", "x")).groupBy("j", "x").agg(F.count("*").alias("n"))
    ordered = Window.partitionBy("j").orderBy("x")
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = values.select("j", "x", F.row_number().over(ordered).alias("rank"), F.sum("n").over(upto).alias("upto"))
    ends = ranked.groupBy("j").agg(F.max("rank").alias("different"), F.max("upto").alias("rows"))
    part = F.when(F.col("different") <= bins, F.col("rank")).otherwise(F.ceil(F.col("upto") * bins / F.col("rows")))
    found = (ranked.join(ends, "j").groupBy("j", part.alias("part")).agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
             .orderBy("j", "part").collect())
    cuts: list[np.ndarray] = [np.zeros(0)] * count
    for j, parts in itertools.groupby(found, lambda r: r["j"]):
        parts = list(parts)
        middle = [(a["hi"] / 2 + b["lo"] / 2, a["hi"], b["lo"]) for a, b in itertools.pairwise(parts)]
        cuts[j] = np.array([m if hi <= m < lo else hi for m, hi, lo in middle])
    return cuts


def binned(cuts: list[np.ndarray], column: str = "xs") -> F.Column:
    """The bins of a row's feature values, a byte or two each."""
    kind = code_type(cuts)

    @F.arrow_udf("binary")
    def codes(xs: pa.Array) -> pa.Array:
        x = xs.flatten().to_numpy(zero_copy_only=False).reshape(len(xs), len(cuts))
        out = np.empty(x.shape, kind)
        for j, cut in enumerate(cuts):
            out[:, j] = np.searchsorted(cut, x[:, j])
        return pa.array([row.tobytes() for row in out], pa.binary())

    return codes(F.col(column))


def code_type(cuts: list[np.ndarray]) -> type:
    return np.uint8 if max(map(len, cuts), default=0) < 256 else np.int16


def _matrix(column: pa.ChunkedArray | pa.Array, width: int, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, width)


def _trees(table: pa.Table) -> Iterator[tuple[int, Tree]]:
    for row in table.select(["tree", *NODES]).sort_by("tree").to_pylist():
        yield row["tree"], Tree.from_bytes(*(row[c] for c in NODES))


# ---------------------------------------------------------------- the forest

@dataclass
class FittedForest:
    """A fitted forest; it predicts the mean over its trees.

    ``table`` has a row for each tree. ``seeds`` tells which rows each tree
    drew, or is None if the forest isn't to be scored out of bag.
    """

    features: tuple[str, ...]
    cuts: list[np.ndarray]
    table: DataFrame
    num_trees: int
    num_nodes: int
    seeds: list[int] | None

    def _scored(self, rows: DataFrame, *by: str, run: Callable, schema: str) -> DataFrame:
        """What ``run`` makes of each block of rows and each slice of trees.

        Blocks are hashed by ``by``. The slices depend on the trees alone, so
        that sums over them are the same on every cluster.
        """
        tasks, count = _tasks(rows.sparkSession), rows.count()
        slices = max(1, min(self.num_trees, math.ceil(self.num_nodes / SLICE_NODES)))
        blocks = max(1, math.ceil(count / BLOCK_ROWS), min(math.ceil(count / CHUNK), math.ceil(tasks / slices)))
        left = rows.select("*", F.pmod(F.xxhash64(*by), F.lit(blocks)).alias("block"),
                           F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"))
        right = self.table.select("tree", *NODES, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
                                  F.floor(F.col("tree") * slices / self.num_trees).cast("int").alias("slice"))
        # the work isn't in the size of the groups, so their number of tasks is fixed
        parts = max(tasks, 2 * slices * blocks)
        sides = [side.repartition(parts, "block", "slice").groupBy("block", "slice") for side in (left, right)]
        return sides[0].cogroup(sides[1]).applyInArrow(run, schema)

    def _mean(self, df: DataFrame, drawn_by: F.Column, column: str, seeds: list[int] | None) -> DataFrame:
        width, kind = len(self.cuts), code_type(self.cuts)
        points = df.withColumns({"_codes": binned(self.cuts), "_hash": drawn_by})

        def run(rows: pa.Table, trees: pa.Table) -> pa.Table:
            codes, hashes = _matrix(rows["_codes"], width, kind), rows["_hash"].to_numpy()
            total, count = np.zeros(len(codes)), np.zeros(len(codes), np.int64)
            for number, tree in _trees(trees) if len(codes) else ():
                asked = np.arange(len(codes)) if seeds is None else np.flatnonzero(draws(hashes, seeds[number]) == 0)
                total[asked] += leaf_values(tree, codes[asked])
                count[asked] += 1
            return pa.table({"_codes": rows["_codes"], "_hash": rows["_hash"], "slice": rows["slice"], "total": total, "count": count})

        sums = self._scored(points.select("_codes", "_hash").distinct(), "_codes", "_hash", run=run,
                            schema="_codes binary, _hash long, slice int, total double, count long")
        part = F.sort_array(F.collect_list(F.struct("slice", "total", "count")))
        means = sums.groupBy("_codes", "_hash").agg(part.alias("_parts")).select("_codes", "_hash", (
            F.aggregate("_parts", F.lit(0.0), lambda a, p: a + p["total"])
            / F.nullif(F.aggregate("_parts", F.lit(0).cast("long"), lambda a, p: a + p["count"]), F.lit(0))).alias(column))
        return points.join(means, ["_codes", "_hash"], "left").select(*df.columns, column)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` to rows that carry the ``xs`` feature array."""
        return self._mean(df, F.lit(0).cast("long"), "prediction", None)

    __call__ = predict

    def predict_out_of_bag(self, df: DataFrame, key: str = "geoid") -> DataFrame:
        """Add ``oob_prediction`` by the trees that did not draw a row; NULL if there are none."""
        if self.seeds is None:
            return df.withColumn("oob_prediction", F.lit(None).cast("double"))
        return self._mean(df, F.xxhash64(key), "oob_prediction", self.seeds)

    def coded(self, column: str = "xs") -> F.Column:
        """Feature values in the form that ``shuffled_errors`` takes."""
        return binned(self.cuts, column)

    def shuffled_errors(self, rows: DataFrame, groups: Sequence[int]) -> DataFrame:
        """(r, j, more): by how much the squared error of repeat r grows when the features of group j are shuffled.

        ``rows`` has the repeat r, the label _y, and the coded features of the
        row (xs) and of the one whose values it takes (_ds).
        """
        width, kind, groups, trees_in_all = len(self.cuts), code_type(self.cuts), np.asarray(groups), self.num_trees
        size = int(groups.max()) + 1

        def run(rows: pa.Table, trees: pa.Table) -> pa.Table:
            # every slice of trees puts the block's rows in the same order
            rows = rows.sort_by([(c, "ascending") for c in ("r", "_y", "xs", "_ds")])
            codes, others = _matrix(rows["xs"], width, kind), _matrix(rows["_ds"], width, kind)
            value, change = np.zeros(len(codes)), np.zeros((len(codes), size))
            grown = list(_trees(trees)) if len(codes) else []
            starts = range(0, len(codes), CHUNK)
            for a in range(0, len(codes), 8 * CHUNK):
                part = slice(a, a + 8 * CHUNK)
                for _, tree in grown:
                    add_shuffled(tree, codes[part], others[part], groups, value[part], change[part])
            r, y = rows["r"].to_numpy().astype(np.int32), rows["_y"].to_numpy()
            first = {c: rows[c][:1].to_pylist() * len(starts) for c in ("block", "slice")}
            return pa.table({"block": pa.array(first["block"], pa.int64()), "chunk": pa.array(list(range(len(starts))), pa.int32()),
                             "slice": pa.array(first["slice"], pa.int32())} | {
                name: pa.array([x[a:a + CHUNK].tobytes() for a in starts], pa.binary())
                for name, x in (("r", r), ("y", y), ("value", value), ("change", change))})

        def add(table: pa.Table) -> pa.Table:
            parts = table.sort_by("slice")
            r, y = np.frombuffer(parts["r"][0].as_py(), np.int32), np.frombuffer(parts["y"][0].as_py())
            value = sum(np.frombuffer(x) for x in parts["value"].to_pylist()) / trees_in_all
            change = sum(np.frombuffer(x) for x in parts["change"].to_pylist()).reshape(len(y), size) / trees_in_all
            more = change * (change - 2 * (y - value)[:, None])
            repeats = np.unique(r)
            return pa.table({"r": np.repeat(repeats, size), "j": np.tile(np.arange(size, dtype=np.int32), len(repeats)),
                             "more": np.concatenate([more[r == k].sum(axis=0) for k in repeats])})

        chunks = self._scored(rows, "r", "_y", "xs", "_ds", run=run,
                              schema="block long, chunk int, slice int, r binary, y binary, value binary, change binary")
        return chunks.groupBy("block", "chunk").applyInArrow(add, "r int, j int, more double").groupBy("r", "j").agg(F.sum("more").alias("more"))

    @property
    def trees(self) -> list:
        """Number, size and depth of each tree."""
        return self.table.select("tree", "num_nodes", "depth").orderBy("tree").collect()

    def save(self, spark: SparkSession, folder: str) -> None:
        """Store the forest in a new folder."""
        self.table.write.parquet(f"{folder}/trees")
        spark.createDataFrame([(list(self.features), [c.tolist() for c in self.cuts], self.num_trees, self.num_nodes, self.seeds)],
                              "features array<string>, cuts array<array<double>>, num_trees int, num_nodes long, seeds array<long>").write.parquet(f"{folder}/parts")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FittedForest:
        row = spark.read.parquet(f"{folder}/parts").first()
        return cls(tuple(row["features"]), [np.array(c, float) for c in row["cuts"]], spark.read.schema(TREE_SCHEMA).parquet(f"{folder}/trees"),
                   row["num_trees"], row["num_nodes"], row["seeds"] and list(row["seeds"]))

    def tree_table(self, spark: SparkSession) -> DataFrame:
        return self.table.select("tree", "num_nodes", "depth")


def _seeds(rows: DataFrame, params: ModelParams) -> list[int]:
    """A number for each tree by which it draws rows; every tree draws some."""
    # with more rows than these, a tree without any doesn't occur
    few = np.array([r[0] for r in rows.select("hash").limit(64).collect()], np.int64)
    numbers = (n for n in itertools.count(params.seed * 1_000_003) if not len(few) or draws(few, n).any())
    return list(itertools.islice(numbers, params.num_trees))


def _upper_splits(rows: DataFrame, unpacked: Callable, seeds: list[int], width: int, bins: int, group_rows: int,
                  memory: int, params: ModelParams) -> tuple[dict, dict]:
    """Splits of all nodes with more than ``group_rows`` rows, by tree and node, and values of those that can't be split."""
    splits: dict[int, dict] = {t: {} for t in range(len(seeds))}
    leaves: dict[tuple[int, int], float] = {}
    large = {t: [1] for t in splits} if rows.count() > group_rows else {}
    most, least = max(1, memory * 2 ** 20 // (16 * width * bins)), params.min_instances_per_node

    def best(table: pa.Table) -> pa.Table:
        tally = sum(np.frombuffer(x) for x in table["tally"].to_pylist()).reshape(2, width, bins)
        (n, s), split = tally[:, 0].sum(axis=1), best_split(tally, least)
        below = tally[0, split[0], :split[1] + 1].sum() if split else 0.0
        return pa.table({"tree": table["tree"][:1], "node": table["node"][:1], "feature": pa.array([split[0] if split else -1], pa.int32()),
                         "cut": pa.array([split[1] if split else 0], pa.int32()), "below": [float(below)], "above": [float(n - below)], "value": [float(s / n)]})

    while large:
        def tally(batches: Iterator[pa.RecordBatch], large: dict = large) -> Iterator[pa.RecordBatch]:
            sums: dict[tuple[int, int], np.ndarray] = {}

            def sent() -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays([pa.array([k[0] for k in sums], pa.int32()), pa.array([k[1] for k in sums], pa.int64()),
                                                   pa.array([x.tobytes() for x in sums.values()], pa.binary())], ["tree", "node", "tally"])

            for codes, hashes, y in map(unpacked, batches):
                for tree, nodes in large.items():
                    weight, node = draws(hashes, seeds[tree]), route(codes, splits[tree])
                    for number in nodes:
                        at = np.flatnonzero((node == number) & (weight > 0))
                        if len(at):
                            sums[tree, number] = sums.get((tree, number), 0) + histogram(codes[at], weight[at], y[at], bins)
                    if len(sums) >= most:
                        yield sent()
                        sums.clear()
            yield sent()

        found = rows.mapInArrow(tally, "tree int, node long, tally binary").groupBy("tree", "node").applyInArrow(
            best, "tree int, node long, feature int, cut int, below double, above double, value double").collect()
        large = {}
        for r in found:
            if r["feature"] < 0:
                leaves[r["tree"], r["node"]] = r["value"]
                continue
            splits[r["tree"]][r["node"]] = (r["feature"], r["cut"])
            below = [2 * r["node"] + i for i, n in enumerate((r["below"], r["above"])) if n > group_rows]
            if below and r["node"].bit_length() < params.max_depth:
                large.setdefault(r["tree"], []).extend(below)
    return splits, leaves


def fit_forest(prepared: DataFrame, features: Sequence[str], label: str = "sales", params: ModelParams = DEFAULT_MODEL,
               leave_out: bool = False, key: str = "geoid", group_rows: int | None = None) -> FittedForest:
    """Fit ``params.num_trees`` trees, each on its own bootstrap sample of the rows.

    With ``leave_out`` the forest can score rows by the trees that left them
    out. A group that grows a part of a tree has at most ``group_rows`` rows,
    by default as many as fit in a task's share of the memory.
    """
    spark, width, bins = prepared.sparkSession, len(features), params.max_bins
    memory = fit_memory(spark, params, spark.sparkContext.defaultParallelism)
    group_rows = group_rows or memory * 2 ** 20 // (4 * (width + 32))
    cuts = candidate_cuts(prepared, width, bins)
    kind = code_type(cuts)
    rows = prepared.select(binned(cuts).alias("codes"), F.xxhash64(key).alias("hash"), F.col(label).cast("double").alias("y"))
    seeds = _seeds(rows, params)

    def unpacked(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return _matrix(batch.column(0), width, kind), batch.column(1).to_numpy(), batch.column(2).to_numpy()

    splits, leaves = _upper_splits(rows, unpacked, seeds, width, bins, group_rows, memory, params)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, hashes, y in map(unpacked, batches):
            for tree, seed in enumerate(seeds):
                weight, node = draws(hashes, seed).astype(np.uint8), route(codes, splits[tree])
                groups = [(n, np.flatnonzero((node == n) & (weight > 0))) for n in np.unique(node).tolist() if (tree, n) not in leaves]
                groups = [(n, at) for n, at in groups if len(at)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([tree] * len(groups), pa.int32()), pa.array([n for n, _ in groups], pa.int64())]
                    + [pa.array([x[at].tobytes() for _, at in groups], pa.binary()) for x in (codes, hashes, y, weight)],
                    ["tree", "node", "codes", "hash", "y", "weight"])

    def grown(table: pa.Table) -> pa.Table:
        hashes, y, weight = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in (("hash", np.int64), ("y", np.float64), ("weight", np.uint8)))
        order, node = np.lexsort((y, hashes)), table["node"][0].as_py()
        tree = grow(_matrix(table["codes"], width, kind)[order], weight[order], y[order], bins,
                    params.max_depth - node.bit_length() + 1, params.min_instances_per_node)
        return pa.table({"tree": table["tree"][:1], "node": table["node"][:1]} | {c: pa.array([x], pa.binary()) for c, x in zip(NODES, tree.to_bytes())})

    def joined(table: pa.Table) -> pa.Table:
        number = table["tree"][0].as_py()
        tree = graft(splits[number], {r["node"]: Tree.from_bytes(*(r[c] for c in NODES)) for r in table.to_pylist()})
        return pa.table({"tree": table["tree"][:1], "num_nodes": pa.array([len(tree.left)], pa.int32()), "depth": pa.array([tree.depth()], pa.int32())}
                        | {c: pa.array([x], pa.binary()) for c, x in zip(NODES, tree.to_bytes())})

    part_schema = "tree int, node long, feature binary, cut binary, left binary, value binary"
    # growing takes long for its few bytes, so the number of tasks is fixed
    parts = (rows.mapInArrow(deal, "tree int, node long, codes binary, hash binary, y binary, weight binary")
             .repartition(2 * _tasks(spark), "tree", "node").groupBy("tree", "node").applyInArrow(grown, part_schema))
    if leaves:
        alone = [(t, n, *map(bytearray, Tree.of([-1], [0], [-1], [v]).to_bytes())) for (t, n), v in leaves.items()]
        parts = parts.unionByName(spark.createDataFrame(alone, part_schema))
    table = materialize(parts.groupBy("tree").applyInArrow(joined, TREE_SCHEMA))
    size = table.agg(F.count("*"), F.coalesce(F.sum("num_nodes"), F.lit(0))).first()
    return FittedForest(tuple(features), cuts, table, size[0], size[1], seeds if leave_out else None)


def oob_score(fitted: FittedForest, prepared: DataFrame, label: str = "sales", key: str = "geoid") -> DataFrame:
    """Out-of-bag R squared of a forest fitted with ``leave_out``.

    Returns one row: trees, rows, rows never out of bag (excluded), rows scored,
    and oob_r2 over the scored rows.
    """
    rows = fitted.predict_out_of_bag(prepared, key)
    y, pred = F.col(label), F.col("oob_prediction")
    sst = variance(F.when(pred.isNotNull(), y)) * F.count(pred)
    return rows.agg(
        F.lit(fitted.num_trees).alias("trees"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(pred.isNull()).alias("never_out_of_bag"),
        F.count(pred).alias("scored"),
        F.when(sst > 0, F.lit(1.0) - F.sum((y - pred) ** 2) / sst).alias("oob_r2"))
