"""Which of many features only repeat others, and how collinear the rest are.

A table of any number of rows is reduced to a triangular matrix with as many
rows as features, which has the same lengths and angles between its columns
(a QR factorisation): each task reduces its rows block by block, then groups of
the results are reduced again. Unlike sums of products this keeps all digits,
and its plan doesn't grow with the number of features.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Triangles that are reduced together.
FAN_IN = 16


def _reduced(rows: np.ndarray) -> np.ndarray:
    return np.linalg.qr(rows, mode="r")


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    blocks = [np.frombuffer(x, np.float64).reshape(-1, width) for x in column.to_pylist()]
    return np.concatenate(blocks) if blocks else np.zeros((0, width))


@dataclass
class Spread:
    """How the columns of a table vary, without their means: ``triangle.T @ triangle`` has their sums of products."""

    triangle: np.ndarray
    rows: int

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str]) -> Spread:
        """From the rows of a table; none of the features may be NULL."""
        width = len(features) + 1
        values = df.select(F.array(*[F.col(c).cast("double") for c in features]).alias("xs"))
        first = values.first()
        if first is None:
            return cls(np.zeros((0, width - 1)), 0)
        # taken from all rows, the first one makes constant features exactly zero
        origin = np.array(first["xs"])

        def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, count = np.zeros((0, width)), 0
            for batch in batches:
                xs = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, width - 1) - origin
                total, count = _reduced(np.concatenate([total, np.column_stack([np.ones(len(xs)), xs])])), count + len(xs)
            if count:
                yield pa.RecordBatch.from_arrays([pa.array([count]), pa.array([total.tobytes()], pa.binary())], ["rows", "triangle"])

        def reduce_triangles(table: pa.Table) -> pa.Table:
            total = _reduced(_matrix(table["triangle"], width))
            return pa.table({"rows": [sum(table["rows"].to_pylist())], "triangle": pa.array([total.tobytes()], pa.binary())})

        schema = "rows long, triangle binary"
        parts = values.mapInArrow(reduce_rows, schema)
        left = values.rdd.getNumPartitions()
        while left > FAN_IN:
            left = -(-left // FAN_IN)
            parts = parts.groupBy(F.pmod(F.xxhash64("triangle"), F.lit(left))).applyInArrow(reduce_triangles, schema)
        found = parts.toArrow()
        total = _reduced(_matrix(found["triangle"], width))
        # what is below the column of ones is free of the means
        return cls(total[1:, 1:], sum(found["rows"].to_pylist()))

    def correlations(self) -> np.ndarray:
        """Pearson correlation of each two columns; 0 for a constant one."""
        size = np.sqrt((self.triangle ** 2).sum(axis=0))
        scaled = self.triangle / np.where(size > 0, size, 1.0)
        return scaled.T @ scaled

    def redundant(self, tolerance: float = 1e-9) -> list[bool]:
        """Whether each column is constant, or the earlier ones that aren't redundant explain all but a trace of its variance."""
        basis = np.zeros((self.triangle.shape[0], 0))
        found = []
        for column in self.triangle.T:
            size = np.linalg.norm(column)
            rest = column / size if size > 0 else column
            for _ in range(2):  # the second time takes away what rounding left
                rest = rest - basis @ (basis.T @ rest)
            left = np.linalg.norm(rest)
            found.append(bool(size == 0 or left ** 2 < tolerance or basis.shape[1] >= self.rows - 1))
            if not found[-1]:
                basis = np.column_stack([basis, rest / left])
        return found

    def inflation(self, columns: Sequence[int]) -> np.ndarray:
        """Variance inflation factor of each of some columns, none of them redundant, among these."""
        chosen = self.triangle[:, columns]
        if not len(columns):
            return np.zeros(0)
        size = np.linalg.norm(chosen, axis=0)
        inverse = np.linalg.inv(_reduced(chosen / size))
        return np.maximum((inverse ** 2).sum(axis=1), 1.0)


def linked_groups(correlations: np.ndarray, kinds: Sequence[str | None], least: float) -> list[int]:
    """Group of each feature, numbered from 1 in the order of their first features.

    Features of the same kind go together, and so do those whose correlation is
    ``least`` or more in size, directly or through others. A kind of None is no one else's.
    """
    group = list(range(len(kinds)))
    linked = np.abs(correlations) >= least
    for a in range(len(kinds)):
        for b in range(a):
            if group[a] != group[b] and (linked[a, b] or kinds[a] is not None and kinds[a] == kinds[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    number: dict[int, int] = {}
    return [number.setdefault(g, len(number) + 1) for g in group]
