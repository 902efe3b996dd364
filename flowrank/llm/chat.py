"""Rendering conversations from the perspective of every participant.

For each speaker of a conversation all turns are rendered once more, with that
speaker as the assistant and the others as named users. A mask marks what the
model learns: the assistant's own words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowrank.llm.arrow import read_table

START, END = "<|turn|>", "<|end|>"
UNNAMED = "unknown"


def rotate_perspectives(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role",
                        text: str = "text", context_speakers: tuple[str, ...] = ("system",)) -> DataFrame:
    """One row per turn and participant: (conv_id, assistant, turn, rendered, mask_start, mask_length).

    Read in the order of ``turn``, the rows of one ``conv_id`` and ``assistant``
    are the dialogue from that participant's view. ``rendered`` is the marked-up
    turn. The ``mask_length`` characters from ``mask_start`` on are to be learnt:
    the assistant's words and the end mark after them, or none in other turns.
    ``context_speakers`` set the scene: they keep their name and take no view.

    Null texts are empty turns; null speakers count as one participant named
    "unknown"; a null conversation id is a conversation of its own; repeated
    rows stay; other columns are ignored. Turn marks inside a text are broken up
    so that they cannot be taken for real ones. No conversation is gathered in
    one place, so its length does not matter.
    """
    said = turns.select(F.col(conversation).alias("conv_id"), F.col(turn).alias("turn"),
                        F.coalesce(F.col(speaker).cast("string"), F.lit(UNNAMED)).alias("speaker"),
                        F.replace(F.coalesce(F.col(text), F.lit("")), F.lit("<|"), F.lit("< |")).alias("words"))
    views = (said.filter(~F.col("speaker").isin(*context_speakers)) if context_speakers else said)
    views = views.select(F.col("conv_id").alias("_conv"), F.col("speaker").alias("assistant")).distinct()
    own = F.col("speaker") == F.col("assistant")
    context = F.col("speaker").isin(*context_speakers) if context_speakers else F.lit(False)
    name = F.regexp_replace("speaker", r"[\s<|>]+", "_")
    head = F.concat(F.lit(START), F.when(own, "assistant").when(context, name).otherwise(F.concat(F.lit("user:"), name)), F.lit("\n"))
    return (said.join(views, F.col("conv_id").eqNullSafe(F.col("_conv")))
            .select("conv_id", "assistant", "turn", F.concat(head, "words", F.lit(END)).alias("rendered"),
                    F.when(own, F.length(head)).otherwise(0).alias("mask_start"),
                    F.when(own, F.length("words") + len(END)).otherwise(0).alias("mask_length")))


def rotated_conversations_job(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations from the view of each participant."""
    return rotate_perspectives(read_table(spark, folder, "conversations"))
