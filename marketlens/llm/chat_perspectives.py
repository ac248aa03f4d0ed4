"""Chat training texts from every participant's point of view.

A dialogue between several speakers is rendered once for each of them: that
speaker's turns become the assistant's, all others' become turns of named
users, and only the assistant's words are marked as training targets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Turns rendered as one text, and how many of them open the next text too.
PIECE_TURNS, CONTEXT_TURNS = 64, 8

#: Turn numbers whose counts are added up by one task.
COUNT_BLOCK = 4096


def _long_dialogues(said: DataFrame) -> DataFrame:
    """For each turn number of a dialogue that needs several texts: its rows, and how many come before it."""
    counts = said.groupBy("conv_id", "turn").agg(F.count("*").alias("rows")).withColumn("block", F.floor(F.col("turn") / COUNT_BLOCK))
    blocks = counts.groupBy("conv_id", "block").agg(F.sum("rows").alias("in_block"))
    whole = Window.partitionBy("conv_id")
    before = blocks.select(
        "conv_id", "block", F.sum("in_block").over(whole).alias("in_dialogue"),
        (F.sum("in_block").over(whole.orderBy("block")) - F.col("in_block")).alias("before")).where(F.col("in_dialogue") > PIECE_TURNS)
    earlier = F.sum("rows").over(Window.partitionBy("conv_id", "block").orderBy("turn")) - F.col("rows")
    return counts.join(before, ["conv_id", "block"]).select("conv_id", "turn", "rows", (F.col("before") + earlier).alias("start"))


def rotate_perspectives(turns: DataFrame, system: str = "system") -> DataFrame:
    """One row for each dialogue, participant and piece of the dialogue.

    ``turns`` has conv_id, turn, role (who speaks) and text; other columns are
    ignored. Returns conv_id, assistant (the participant), piece, n_turns,
    text, and targets: start and end of each stretch of ``text``, in
    characters, that the assistant said. Dialogues of up to 64 turns are one
    piece. Longer ones are cut every 64 turns, and each later piece opens with
    the dialogue's first system message and the 8 turns before it, which are
    no targets there. Turn numbers may repeat: their rows stay together in the
    order of speaker and text, unless over 64 share one number, which are
    dealt out over its stretch of the dialogue. Rows that repeat are kept. A
    null turn comes first, a null or blank role is the speaker "unknown", a
    null text is empty, and a row without conv_id belongs to no dialogue.
    Speaker ``system`` stays the system and has no perspective of its own.
    """
    said = turns.where("conv_id is not null").select(
        "conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(-(1 << 63))).alias("turn"),
        F.coalesce(F.nullif(F.trim("role"), F.lit("")), F.lit("unknown")).alias("speaker"),
        # a text can't open or close a turn of its own
        F.replace(F.coalesce("text", F.lit("")), F.lit("<|im_"), F.lit("<| im_")).alias("text"))
    speakers = said.where(F.col("speaker") != system).select("conv_id", F.col("speaker").alias("assistant")).distinct()

    crowded = F.when(F.col("rows") > PIECE_TURNS, F.pmod(F.xxhash64("row"), "rows")).otherwise(0)
    placed = said.withColumn("row", F.monotonically_increasing_id()).join(_long_dialogues(said), ["conv_id", "turn"], "left").withColumn(
        "place", F.coalesce(F.col("start") + crowded, F.lit(0))).withColumn("piece", F.floor(F.col("place") / PIECE_TURNS))
    opening = placed.where((F.col("speaker") == system) & F.col("start").isNotNull()).groupBy("conv_id").agg(
        F.min(F.struct("turn", "text")).alias("opening"))
    leads_on = F.col("start").isNotNull() & (F.col("place") % PIECE_TURNS >= PIECE_TURNS - CONTEXT_TURNS)
    said = placed.select("conv_id", "turn", "speaker", "text", "piece", F.explode(
        F.when(leads_on, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))).alias("later")).withColumn(
            "piece", F.col("piece") + F.col("later"))

    own = F.col("speaker") == F.col("assistant")
    target = own & (F.col("later") == 0)
    head = F.concat(F.lit("<|im_start|>"), F.when(own, "assistant").when(F.col("speaker") == system, system).otherwise(
        F.concat(F.lit("user name="), "speaker")), F.lit("\n"))
    seen = said.join(speakers, "conv_id").select(
        "conv_id", "assistant", "piece", (F.col("later") == 0).alias("new"), F.struct(
            "turn", "speaker", "text", target.alias("own"), F.length(head).alias("head"),
            F.concat(head, "text", F.lit("<|im_end|>\n")).alias("shown")).alias("said"))
    # a dialogue may end with turns that would only lead on to a further piece
    parts = seen.groupBy("conv_id", "assistant", "piece").agg(
        F.sort_array(F.collect_list("said")).alias("said"), F.max("new").alias("new")).where("new")

    title = f"<|im_start|>{system}\n"
    first = F.struct(F.col("opening.turn").alias("turn"), F.lit(system).alias("speaker"), F.col("opening.text").alias("text"),
                     F.lit(False).alias("own"), F.lit(len(title)).alias("head"),
                     F.concat(F.lit(title), "opening.text", F.lit("<|im_end|>\n")).alias("shown"))
    shown_already = F.exists("said", lambda x: (x["turn"] == F.col("opening.turn")) & (x["speaker"] == system) & (x["text"] == F.col("opening.text")))
    parts = parts.join(opening, "conv_id", "left").withColumn("said", F.when(
        F.col("opening").isNotNull() & (F.col("piece") > 0) & ~shown_already, F.concat(F.array(first), "said")).otherwise(F.col("said")))

    none = F.array().cast("array<struct<start:int,end:int>>")
    spans = F.aggregate(
        "said", F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda x, turn: F.struct(
            (x["at"] + F.length(turn["shown"])).alias("at"),
            F.when(turn["own"], F.concat(x["spans"], F.array(F.struct(
                (x["at"] + turn["head"]).alias("start"),
                (x["at"] + turn["head"] + F.length(turn["text"])).alias("end"))))).otherwise(x["spans"]).alias("spans")),
        lambda x: x["spans"])
    return parts.select("conv_id", "assistant", "piece", F.size("said").alias("n_turns"),
                        F.array_join("said.shown", "").alias("text"), spans.alias("targets"))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation, rendered for each of its participants."""
    return rotate_perspectives(spark.read.parquet(f"{data_dir}/conversations.parquet"))
