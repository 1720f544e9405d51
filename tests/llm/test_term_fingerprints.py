"""Fingerprints of terms: edited texts, order of documents, and how well copies stand out, on made-up texts."""

import hashlib
import random

from pyspark.sql import functions as F
from rows import documents, frame, words

from retail_pulse.llm import term_fingerprints


def test_edited_texts_and_equal_fingerprints(spark):
    rows = documents()
    found = {r.doc_id: r for r in term_fingerprints.edited_fingerprints(frame(spark, rows)).collect()}
    order = sorted(((i, t or "") for i, t in rows), reverse=True)
    assert len(found) == len(rows)
    prints = {}
    for (doc, text), (_, after) in zip(order, order[1:] + order[:1]):
        cut = len(text) // 3
        edited = text[: len(text) - cut] + after[:cut]
        assert (found[doc].n_chars, found[doc].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert prints.setdefault(text, found[doc].fingerprint) == found[doc].fingerprint
        assert 0 <= found[doc].near_edited <= 1 and 0 <= found[doc].near_next <= 1
        assert edited != text or found[doc].near_edited == 1 and found[doc].fingerprint == found[doc].edited_fingerprint
        assert after != text or found[doc].near_next == 1


def test_edited_copies_stand_out(spark):
    """Held-out judgement: edited copies are closer than neighbours of the same language."""
    rng = random.Random(9)
    usual = words(rng, 40)
    rows = [(i, " ".join(rng.choice(usual) if rng.random() < 0.4 else words(rng, 1)[0] for _ in range(rng.choice([12, 60, 400, 3000])))) for i in range(300)]
    found = term_fingerprints.edited_fingerprints(frame(spark, rows))
    best = found.agg(F.avg((F.col("near_edited") > F.col("near_next")).cast("int")), F.avg("near_edited"), F.avg("near_next")).first()
    assert best[0] > 0.97 and best[1] > 0.3 and best[2] < 0.15


def test_odd_tables(spark):
    one = frame(spark, [(5, "only one text"), (None, "no id")])
    row = term_fingerprints.edited_fingerprints(one).collect()
    assert [(r.doc_id, r.near_next) for r in row] == [(5, 1.0)]
    assert term_fingerprints.edited_fingerprints(one.union(one)).count() == 1
    assert term_fingerprints.edited_fingerprints(one.limit(0)).count() == 0
    plan = term_fingerprints.edited_fingerprints(one)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
