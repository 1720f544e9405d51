"""The operators applied to the corpus tables of a source folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from ..sources.tables import read_table
from .centroids import cluster
from .collocations import collocations
from .common import tokenizer_file
from .decontamination import contamination_digests
from .importance_resampling import resample
from .inner_product_search import top_k
from .language_id import identify
from .lexicon import token_digests
from .perspectives import perspectives
from .repeated_passages import removal_digests
from .simhash import near_duplicates
from .term_fingerprints import edited_fingerprints
from .token_records import id_width, read_records, record_digests, write_records
from .warc import archived_pages

WORD_VOCABULARY, BYTE_VOCABULARY = "word_bpe_49k.json", "byte_bpe_50k.json"


def chat_perspectives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every conversation as seen by each of its participants."""
    return perspectives(read_table(spark, source_dir, "conversations"))


def page_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pages written to WARC archives and read back."""
    return archived_pages(read_table(spark, source_dir, "pages"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents' words that lie in passages of the benchmark."""
    return contamination_digests(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents' languages, weighed with their declared language and source."""
    return identify(read_table(spark, source_dir, "documents"), F.col("lang"), F.col("source"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents' fingerprints and groups of near copies."""
    return near_duplicates(read_table(spark, source_dir, "documents"))


def quality_resampling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents drawn in proportion to their likeness to those labelled good."""
    return resample(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    return top_k(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def lexicon_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents encoded through the corpus's own lexicon, and decoded again."""
    return token_digests(read_table(spark, source_dir, "documents"), tokenizer_file(WORD_VOCABULARY))


def token_record_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents' tokens written to record files in the order of their ids, and read back."""
    vocabulary = tokenizer_file(BYTE_VOCABULARY)
    files = write_records(read_table(spark, source_dir, "documents"), vocabulary, work_dir(spark, "token-records"))
    return record_digests(read_records(files, id_width(vocabulary)), id_width(vocabulary))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes of documents that repeat earlier text, and digests of what is left."""
    return removal_digests(read_table(spark, source_dir, "documents"))


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each language's phrases whose words belong together most."""
    return collocations(read_table(spark, source_dir, "documents"))


def centroid_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vectors in clusters around forty centroids."""
    return cluster(read_table(spark, source_dir, "embeddings"))


def term_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents' fingerprints, compared with those of edited copies and of other documents."""
    return edited_fingerprints(read_table(spark, source_dir, "documents"))
