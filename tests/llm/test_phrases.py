"""Phrases that belong together, against plain counting, on made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from rows import documents

from retail_pulse.llm import collocations


def plain_collocations(rows, least, top):
    counts, total = Counter(), Counter()
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i : i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    found = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    inside = {(p[0], *p[i:j]) for p, a in found.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) - 1 and a >= found[(p[0], *p[i:j])]}
    out = set()
    for lang in total:
        rows = []
        for p, a in found.items():
            if p[0] == lang and p not in inside:
                n = total[lang]
                score, _, l, r = min((1000 * a * n // (counts[p[:k]] * counts[(lang, *p[k:])]), k, counts[p[:k]], counts[(lang, *p[k:])])
                                     for k in range(2, len(p)))
                rows.append((-score, -a, " ".join(p[1:]).encode(), l, r, n))
        out |= {(lang, rank, p.decode(), -a, l, r, n, -s) for rank, (s, a, p, l, r, n) in enumerate(sorted(rows)[:top], 1)}
    return out


def spoken(seed):
    rng = random.Random(seed)
    some = ["of", "the", "The", "new", "york", "times", "é", "a\x1cb", "x\xa0y", "漢字"]
    ends = [" ", "  ", "\t", " ", " ", ". ", ",", "\n", "?!"]
    rows = [(t, rng.choice(["xa", "xb", None])) for _, t in documents()]
    for i in range(60):
        words = [w for _ in range(rng.randint(0, 80)) for w in (["red", "hot", "chili"] if rng.random() < 0.1 else [rng.choice(some)])]
        rows.append(("".join(w + rng.choice(ends) for w in words), rng.choice(["xa", "xa", "xb", None, "und"])))
    return [*rows, rows[-1], rows[-2]]


@pytest.mark.parametrize("block", [64, 4 << 20])
def test_collocations(spark, monkeypatch, block):
    """Also with stretches of a few words, so that many phrases lie across their borders."""
    monkeypatch.setattr(collocations, "TEXT_BYTES", block)
    monkeypatch.setattr(collocations, "ENTRIES", 50)
    monkeypatch.setattr(collocations, "HASHES", 500)
    rows = spoken(1)
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, size int, phrase string").repartition(4)
    for least, top in ((5, 2000), (3, 7)):
        assert {tuple(r) for r in collocations.collocations(table, least, top).collect()} == plain_collocations(rows, least, top)
    assert collocations.collocations(table.limit(0)).count() == 0


def test_scores_beyond_64_bits(spark):
    big = 10**12
    one = spark.createDataFrame([("x", 2, "a b", 7 * big)], "lang string, size int, phrase string, a long")
    counts = spark.createDataFrame([("x", "a", 9 * big), ("x", "b", 11 * big)], "lang string, phrase string, f long")
    totals = spark.createDataFrame([("x", 123_456 * big)], "lang string, n long")
    assert collocations.scored(one, counts, totals).first().score == 1000 * 7 * 123_456 // 99


def test_summaries_keep_every_frequent_key():
    rng = np.random.default_rng(3)
    parts = [rng.zipf(1.3, 3000) % 100_000 for _ in range(40)]
    true = Counter(np.concatenate(parts).tolist())
    summary, least = collocations.Summary(), 300
    summary.mass = sum(true.values())
    for part in parts:
        keys, counts = np.unique(part, return_counts=True)
        summary.keys.append(keys.astype(np.uint32))
        summary.counts.append(counts)
        summary.merge(summary.capacity(least))
        assert len(summary.keys[0]) <= summary.capacity(least)
    assert 0 < summary.taken < least
    assert {k for k, n in true.items() if n >= least} <= set(summary.survivors(least).tolist())
