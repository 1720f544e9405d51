"""Language identification that weighs the text against what its surroundings say.

Four kinds of evidence are combined by Bayes' rule:

- the text: likelihood of its byte trigrams under one model per language;
- the declared language (an HTML lang attribute or a catalogue entry), which is right most of the time;
- the address suffix and the host: how often their other documents are in each language. Host shares are
  smoothed towards their suffix's, and those towards the whole corpus's.

The text models are fitted on a bounded sample of documents with a declared language. A declared value
counts as a language if it has the form of a language code and at least LEAST documents. The host, suffix
and corpus shares are summed over all documents in one grouped aggregation of their text posteriors.

A document is rejected when no language is likely enough, or when it has no letters at all. Null and
empty texts have no letters. A null or unknown declaration is no evidence; a null host counts as one
host. Repeated rows stay. An empty table, or one without any declared language, gives ``und`` for every
row and rejects nothing else than texts without letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import map_batches, staged, texts, without

BUCKETS = 1 << 16
# Sampled documents per language that fit the text models.
SAMPLE = 500
# Documents that must declare a language before it gets a model.
LEAST = 10
LANGUAGE_CODE = "^[a-z]{2,3}$"
# Trigrams that count as independent evidence, however long the text is.
EVIDENCE = 50
# Chance that a declaration is right, and documents' worth of weight given to the wider shares.
DECLARED_RIGHT, SMOOTHING = 0.9, 10.0
LIKELY = 0.6


def trigrams(text: str) -> np.ndarray:
    b = np.frombuffer(text.lower().encode(), np.uint8).astype(np.uint32)
    return ((b[:-2] * 0x9E37 + b[1:-1]) * 0x85EB + b[2:]) * np.uint32(0xC2B2AE35) >> np.uint32(16)


def text_models(docs: DataFrame, sample: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """The declared languages and each one's trigram log-probabilities, from ``sample`` documents apiece."""
    told = docs.where(F.col("declared").rlike(LANGUAGE_CODE) & F.col("doc_id").isNotNull()).select("doc_id", "declared")
    sizes = told.groupBy("declared").agg(F.count("*").alias("size")).where(F.col("size") >= LEAST)
    # A share of the ids with about four samples' worth of documents, so that picking the sample from it stays small.
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30) < 4 * sample / F.col("size")
    order = Window.partitionBy("declared").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = told.join(F.broadcast(sizes), "declared").where(drawn).withColumn("place", F.row_number().over(order)).where(
        F.col("place") <= sample).select(F.col("doc_id").alias("id"), "declared")
    fit = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("id")).select("declared", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, text in zip(batch["declared"].to_pylist(), texts(batch["text"])):
                total = found.setdefault(language, np.zeros(BUCKETS, np.int64))
                total += np.bincount(trigrams(text), minlength=BUCKETS)
        for language, total in found.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"declared": [language] * len(at), "bucket": at, "n": total[at]})

    rows = fit.mapInArrow(count, "declared string, bucket long, n long").groupBy("declared", "bucket").agg(F.sum("n")).collect()
    languages = sorted({r[0] for r in rows})
    counts = np.full((len(languages), BUCKETS), 0.1)
    for language, bucket, n in rows:
        counts[languages.index(language), bucket] += n
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True))


def text_evidence(docs: DataFrame, languages: list[str], models: np.ndarray) -> DataFrame:
    """Adds ``fit`` (log-likelihood of the text per language) and ``lettered``; drops the text."""

    def work(batch: pa.RecordBatch) -> dict:
        fits, lettered = [], []
        for text in texts(batch["text"]):
            at = trigrams(text) if len(text.encode()) > 2 else np.zeros(0, np.int64)
            fits.append([float(m[at].mean()) * min(len(at), EVIDENCE) if len(at) else 0.0 for m in models])
            lettered.append(any(map(str.isalpha, text)))
        return {"doc_id": batch["doc_id"], "declared": batch["declared"], "host": batch["host"], "suffix": batch["suffix"],
                "fit": fits, "lettered": lettered}

    return map_batches(docs, work, "doc_id long, declared string, host string, suffix string, fit array<double>, lettered boolean")


def smoothed(counts: list[Column], wider: list[Column]) -> list[Column]:
    """Shares of the counts, with the wider group's shares counted as SMOOTHING more documents."""
    total = sum(counts[1:], counts[0])
    return [(n + SMOOTHING * w) / (total + SMOOTHING) for n, w in zip(counts, wider)]


def host_priors(scored: DataFrame, size: int) -> DataFrame:
    """Per host: the share of each language, smoothed by suffix and corpus."""
    odds = F.transform("fit", lambda x: F.exp(x - F.array_max("fit")))
    total = F.aggregate(odds, F.lit(0.0), lambda a, b: a + b)
    hosts = scored.where("lettered").select("host", "suffix", F.transform(odds, lambda o: o / total).alias("p")).groupBy(
        "host", "suffix").agg(*[F.sum(F.col("p")[i]).alias(f"host{i}") for i in range(size)])
    suffixes = hosts.groupBy("suffix").agg(*[F.sum(f"host{i}").alias(f"suffix{i}") for i in range(size)])
    corpus = [x or 0.0 for x in suffixes.agg(*[F.sum(f"suffix{i}") for i in range(size)]).first()]
    everywhere = [F.lit((x + 1) / (sum(corpus) + size)) for x in corpus]
    by_suffix = smoothed([F.col(f"suffix{i}") for i in range(size)], everywhere)
    by_host = smoothed([F.col(f"host{i}") for i in range(size)], by_suffix)
    return hosts.join(suffixes, "suffix").select("host", F.array(*by_host).alias("prior"))


def identify(docs: DataFrame, declared: Column, host: Column, sample: int = SAMPLE) -> DataFrame:
    """One row per document: doc_id, language, probability and accepted."""
    host = F.lower(F.coalesce(host, F.lit("")))
    docs = docs.select(
        F.col("doc_id").cast("long"), "text",
        F.nullif(F.lower(F.substring_index(F.trim(declared), "-", 1)), F.lit("")).alias("declared"),
        host.alias("host"),
        F.when(host.contains("."), F.substring_index(host, ".", -1)).otherwise("").alias("suffix"),
    )
    languages, models = text_models(docs, sample)
    scored = staged(text_evidence(docs, languages, models), "language-evidence")
    if not languages:
        return scored.select("doc_id", F.lit("und").alias("language"), F.lit(0.0).alias("probability"), F.col("lettered").alias("accepted"))
    names = F.array(*map(F.lit, languages))
    wrong = (1 - DECLARED_RIGHT) / max(1, len(languages) - 1)

    def evidence(fit: Column, i: Column) -> Column:
        said = F.when(~F.coalesce(F.array_contains(names, F.col("declared")), F.lit(False)), 1.0).when(names[i] == F.col("declared"), DECLARED_RIGHT).otherwise(wrong)
        return fit + F.log(F.coalesce(F.col("prior")[i], F.lit(1 / len(languages)))) + F.log(said)

    weighed = scored.join(host_priors(scored, len(languages)), "host", "left").withColumn("log", F.transform("fit", evidence))
    best = F.array_max("log")
    share = 1 / F.aggregate("log", F.lit(0.0), lambda total, x: total + F.exp(x - best))
    return weighed.select(
        "doc_id", F.element_at(names, F.array_position("log", best).cast("int")).alias("language"), share.alias("probability"), "lettered",
    ).select("doc_id", "language", "probability", (F.col("lettered") & (F.col("probability") >= LIKELY)).alias("accepted"))


def identified(docs: DataFrame, declared: Column, host: Column) -> DataFrame:
    """The documents whose language is accepted, with all their columns; those without a doc_id stay."""
    return without(docs, identify(docs, declared, host).where("doc_id is not null and not accepted").select("doc_id"))
