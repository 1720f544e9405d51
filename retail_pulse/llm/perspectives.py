"""Chat transcripts from every participant's point of view.

For each participant of a conversation the whole dialogue is rendered once: the participant's own
messages as the assistant, everyone else's as named users, system messages as they are. The mask lists
the character ranges to train on: the participant's own words with their end marks.

A dialogue longer than ``part_size`` turns is returned in consecutive parts, so no conversation,
however long, has to fit into one task. A part with more messages than that, because many share a turn,
is split further into pieces. The dialogue's first system message opens every later part and piece as
well; ``turns`` does not count it there. Everything runs as DataFrame expressions.

Exact repeats of a message (same turn, speaker and text) are one message. Messages that share a turn
are ordered by speaker and text; where there are more than ``part_size`` of them, they are dealt out to
the pieces by a hash first. A null text is empty; a null or blank role is a speaker named ``unknown``.
Marks of a turn's start or end inside a message or a name are broken up with blanks, so that no message
can pretend to hold another speaker's turn. Messages without a turn number come last, in a part whose number
is null. Messages without a conversation id belong to no dialogue. A conversation of only system messages
has no participant and no rows. Extra columns are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import staged

START, END = "<|im_start|>", "<|im_end|>\n"
SYSTEM = "system"
SPANS = "array<struct<start:int,end:int>>"


def rendered(message: Column, perspective: Column) -> Column:
    """One message as header and body, and whether the participant wrote it."""
    speaker = message["speaker"]
    header = (
        F.when(speaker == perspective, "assistant")
        .when(speaker == SYSTEM, SYSTEM)
        .otherwise(F.concat(F.lit("user name="), speaker))
    )
    return F.struct(
        F.concat(F.lit(START), header, F.lit("\n")).alias("header"),
        F.concat(message["text"], F.lit(END)).alias("body"),
        (speaker == perspective).alias("own"),
    )


def trained_spans(pieces: Column) -> Column:
    """Character ranges of the participant's own bodies in the joined pieces."""
    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["header"])
        end = begin + F.length(piece["body"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(piece["own"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    return F.aggregate(pieces, nothing, step, lambda state: state["spans"])


def harmless(text: Column) -> Column:
    """The text with the marks of turns broken up."""
    return F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "<| $1 |>")


def crowded_turns(messages: DataFrame, part_size: int) -> DataFrame:
    """Turns of parts with more than ``part_size`` messages: the piece each begins in and how many it spreads over."""
    turns = messages.groupBy("conv_id", "part", "turn").agg(F.count("*").alias("n"))
    part = Window.partitionBy("conv_id", "part")
    before = F.sum("n").over(part.orderBy("turn")) - F.col("n")
    return turns.withColumns({"before": before, "size": F.sum("n").over(part)}).where(F.col("size") > part_size).select(
        F.col("conv_id").alias("crowded_conv"), F.col("turn").alias("crowded_turn"),
        F.floor(F.col("before") / part_size).alias("first_piece"), F.ceil(F.col("n") / part_size).alias("spread"))


def in_pieces(messages: DataFrame, part_size: int) -> DataFrame:
    """The messages with the ``piece`` of their part; only parts with too many messages have several."""
    crowded = staged(crowded_turns(messages, part_size), "crowded-turns")  # written first, so that Spark knows its size
    same = (F.col("conv_id") == F.col("crowded_conv")) & F.col("turn").eqNullSafe(F.col("crowded_turn"))
    piece = F.col("first_piece") + F.pmod(F.xxhash64("speaker", "text"), F.col("spread"))
    return messages.join(crowded, same, "left").select(*messages.columns, F.coalesce(piece, F.lit(0)).alias("piece"))


def perspectives(conversations: DataFrame, part_size: int = 256) -> DataFrame:
    """conv_id, perspective (the participant), part, piece, turns, dialogue (text) and mask (ranges to train on)."""
    messages = conversations.where("conv_id is not null").select(
        "conv_id", "turn", F.floor(F.col("turn") / part_size).alias("part"),
        harmless(F.coalesce(F.nullif(F.trim("role"), F.lit("")), F.lit("unknown"))).alias("speaker"),
        harmless(F.coalesce("text", F.lit(""))).alias("text"),
    )
    participants = messages.where(F.col("speaker") != SYSTEM).select("conv_id", F.col("speaker").alias("perspective")).distinct()
    openings = messages.where((F.col("speaker") == SYSTEM) & F.col("turn").isNotNull()).groupBy("conv_id").agg(
        F.min(F.struct("turn", "speaker", "text")).alias("opening"))
    dialogues = in_pieces(messages, part_size).groupBy("conv_id", "part", "piece").agg(
        F.array_sort(F.collect_set(F.struct("turn", "speaker", "text"))).alias("messages"))
    later = F.col("opening").isNotNull() & (F.col("part").isNull() | (F.col("messages")[0] > F.col("opening")))
    opened = F.when(later, F.concat(F.array("opening"), F.col("messages"))).otherwise(F.col("messages"))
    dialogues = dialogues.join(openings, "conv_id", "left").select("conv_id", "part", "piece", F.size("messages").alias("turns"), opened.alias("messages"))
    pieces = F.transform("messages", lambda m: rendered(m, F.col("perspective")))
    return (
        dialogues.join(participants, "conv_id")
        .select("conv_id", "perspective", "part", "piece", "turns", pieces.alias("pieces"))
        .select(
            "conv_id", "perspective", "part", "piece", "turns",
            F.array_join(F.transform("pieces", lambda p: F.concat(p["header"], p["body"])), "").alias("dialogue"),
            trained_spans(F.col("pieces")).alias("mask"),
        )
    )
