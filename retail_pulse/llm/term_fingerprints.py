"""Document fingerprints from the terms that tell documents apart (I-Match), in DataFrame expressions only.

A term is a word of letters and digits. Terms that many documents have say little about any one of them,
and terms that hardly any has are mostly slips, so only those within a band of inverse document frequency
are kept. A text's distinct kept terms are sorted and hashed.

One hash over all terms would change with any edit. So the lexicon is cut into randomised subsets, and each
subset that holds terms of the text gives a hash of its own. Subsets come in several sizes: a long text is
mostly compared by small subsets, which hold one or two of its terms each, a short one by large subsets.
The likeness of two fingerprints is the largest share of equal hashes among the subsets of one size.

The lexicon is a table of ``BITS`` bits with one set for each kept term's hash. The band bounds how many
terms there are by the number of terms in an average document, whatever the size of the corpus. A text that
has none of them keeps all its terms, and one without terms counts as a single term.

Null texts are empty. Rows that share a doc_id must be copies and give one row; rows without one are left
out. An empty table gives an empty result; other columns are not read.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import staged

# Kept terms occur in this share of all documents: at least one in a thousand and at most three in ten.
RAREST_IDF, COMMONEST_IDF = math.log(1000), math.log(10 / 3)
BITS = 1 << 21
# Subset sizes: a term's hash picks one of 2^bits subsets, of which the first ``used`` count.
SIZES = [(3, 8), (6, 16), (9, 24), (12, 24)]
# Hashes of one size that a full likeness takes at least.
ENOUGH = 8


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed only once."""
    return F.transform(F.array(value), use)[0]


def terms(text: Column) -> Column:
    """Hashes of the text's distinct terms, in order."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")
    hashes = F.array_sort(F.array_distinct(F.transform(words, lambda w: F.xxhash64(w))))
    return bind(hashes, lambda found: F.when(F.size(found) > 0, found).otherwise(F.array(F.xxhash64(text))))


def lexicon(docs: DataFrame) -> Column:
    """The table of kept terms' bits, as an array of 64-bit words."""
    documents = docs.count()
    found = docs.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    kept = found.where(F.col("n").between(documents * math.exp(-RAREST_IDF), documents * math.exp(-COMMONEST_IDF)))
    bit = F.col("term").bitwiseAND(BITS - 1)
    words = kept.groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(term & 63 as int))")).alias("bits"))
    table = dict(words.collect())
    return F.split(F.lit(",".join(str(table.get(i, 0)) for i in range(BITS >> 6))), ",").cast("array<bigint>")


def subset_hashes(found: Column, lexicon: Column) -> Column:
    """A 16-bit hash for each subset of the lexicon; null where the text has no term in it."""

    def kept(term: Column) -> Column:
        word = F.get(lexicon, F.shiftright(term.bitwiseAND(BITS - 1), 6).cast("int"))
        return F.getbit(word, term.bitwiseAND(63).cast("int")) == 1

    def of_size(chosen: Column, shift: int, bits: int, used: int) -> Column:
        subset = lambda term: F.shiftrightunsigned(term, shift).bitwiseAND((1 << bits) - 1)
        each = lambda held: F.transform(F.sequence(F.lit(0), F.lit(used - 1)), lambda i: bind(
            F.filter(held, lambda term: subset(term) == i),
            lambda own: F.when(F.size(own) > 0, F.hash(own).bitwiseAND(0xFFFF))))
        return bind(F.filter(chosen, lambda term: subset(term) < used), each)

    shifts = [BITS.bit_length() + sum(b for b, _ in SIZES[:i]) for i in range(len(SIZES))]
    hashes = lambda chosen: F.flatten(F.array(*[of_size(chosen, shift, *size) for shift, size in zip(shifts, SIZES)]))
    return bind(found, lambda every: bind(F.filter(every, kept), lambda some: hashes(F.when(F.size(some) > 0, some).otherwise(every))))


def written(hashes: Column) -> Column:
    """The fingerprint as text: four hexadecimal digits per subset, dashes for an empty one."""
    return F.array_join(F.transform(hashes, lambda h: F.coalesce(F.lower(F.lpad(F.hex(h), 4, "0")), F.lit("----"))), "")


def likeness(a: Column, b: Column) -> Column:
    """Largest share of equal hashes among the subsets of one size, 0 to 1; equal fingerprints have 1."""
    shares, at = [], 1
    for _, used in SIZES:
        pairs = F.arrays_zip(F.slice(a, at, used).alias("a"), F.slice(b, at, used).alias("b"))
        same = F.size(F.filter(pairs, lambda p: F.coalesce(p["a"] == p["b"], F.lit(False))))
        held = F.size(F.filter(pairs, lambda p: p["a"].isNotNull() | p["b"].isNotNull()))
        shares.append(same / F.greatest(held, F.lit(ENOUGH)))
        at += used
    return F.when(a == b, 1.0).otherwise(F.greatest(*shares))


def successors(docs: DataFrame) -> DataFrame:
    """doc_id, next_id (the next smaller doc_id; after the smallest, the largest) and n_chars."""
    lengths = staged(docs.select("doc_id", F.length("text").alias("n_chars")).distinct(), "text-lengths")
    dealt = staged(lengths.repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()), "ordered-lengths")
    largest = dealt.groupBy("part").agg(F.max("doc_id").alias("largest"))
    parts = largest.withColumn("below", F.coalesce(  # one row per partition
        F.lag("largest").over(Window.orderBy("part")), F.max("largest").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))))
    after = F.lag("doc_id").over(Window.partitionBy("part").orderBy("doc_id"))
    return dealt.join(F.broadcast(parts), "part").select("doc_id", F.coalesce(after, "below").alias("next_id"), "n_chars")


def edited_fingerprints(docs: DataFrame, share: int = 3) -> DataFrame:
    """Fingerprints of all documents and of copies whose last 1/``share`` is the next document's beginning.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next (the
    likeness to the edited copy and to the next document).
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    table = lexicon(docs)
    following = successors(docs).withColumn("cut", F.floor(F.col("n_chars") / share).cast("int"))
    # Both joins take the documents dealt by doc_id as they are, so Spark moves the texts once.
    heads = docs.alias("next").join(following.alias("own"), F.col("next.doc_id") == F.col("own.next_id")).select(
        "own.doc_id", "next_id", "n_chars", "cut", F.expr("substring(text, 1, cut)").alias("head"))
    edited = docs.join(heads, "doc_id").withColumn("edited", F.expr("concat(substring(text, 1, n_chars - cut), head)"))
    prints = staged(edited.select(
        "doc_id", "next_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        subset_hashes(terms(F.col("text")), table).alias("own"), subset_hashes(terms(F.col("edited")), table).alias("changed"),
    ).dropDuplicates(["doc_id"]), "fingerprints")
    others = prints.select(F.col("doc_id").alias("next_id"), F.col("own").alias("other"))
    return prints.join(others, "next_id").select(
        "doc_id", F.col("n_chars").cast("long"), "edited_sha256", written(F.col("own")).alias("fingerprint"), written(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"), likeness(F.col("own"), F.col("other")).alias("near_next"))
