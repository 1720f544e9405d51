"""The documents table turned into token ids for training, stage by stage.

Each stage takes the session, the documents its predecessor kept and the source folder. All but the
last return documents with their columns; the last returns their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_pulse.llm.common import staged, tokenizer_file
from retail_pulse.llm.decontamination import uncontaminated
from retail_pulse.llm.jobs import WORD_VOCABULARY
from retail_pulse.llm.language_id import identified
from retail_pulse.llm.lexicon import round_trip
from retail_pulse.llm.repeated_passages import without_repeats
from retail_pulse.llm.simhash import without_near_copies
from retail_pulse.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents whose language cannot be told."""
    return identified(docs, F.col("lang"), F.col("source"))


def one_of_each_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return without_near_copies(docs)


def new_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages that an earlier document, or the same one, already has."""
    return without_repeats(docs)


def free_of_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold passages of the benchmark."""
    return uncontaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text (little-endian 32-bit integers), their number, and the digest of the text they decode to."""
    vocabulary = tokenizer_file(WORD_VOCABULARY)
    return round_trip(docs, vocabulary).select(
        "doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


STAGES = [
    ("language", known_languages),
    ("near copies", one_of_each_copy),
    ("repeated passages", new_passages),
    ("benchmark", free_of_benchmark),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written once before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
