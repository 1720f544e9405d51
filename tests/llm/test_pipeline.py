"""The corpus pipeline from end to end, compared with plain Python on made-up documents."""

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F
from rows import words

import corpus_pipeline
from retail_pulse.llm.decontamination import uncontaminated
from retail_pulse.llm.repeated_passages import without_repeats


def spoken(rng, language, count):
    parts = {"xa": ["the", "ing", "and", "wh", "er"], "xb": ["que", "ción", "os", "la", "ñ"]}[language]
    return " ".join("".join(rng.choices(parts, k=rng.randint(2, 6))) for _ in range(count))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_the_pipeline_keeps_clean_documents_and_cuts_the_rest(spark, scratch):
    rng = random.Random(11)
    item = spoken(rng, "xa", 12)
    rows = [(i, spoken(rng, "xa" if i % 2 else "xb", rng.randint(30, 90)), "xa" if i % 2 else "xb", f"src{i % 5}") for i in range(120)]
    text = {r[0]: r[1] for r in rows}
    passage = spoken(rng, "xb", 60)
    odd = {200: (text[4], "xb"), 201: (text[7].upper(), "xa"), 202: ("12 34 .", None), 203: (None, "xa"),
           204: (spoken(rng, "xa", 40) + f" {item} " + spoken(rng, "xa", 40), "xa"), 205: (spoken(rng, "xb", 30) + " " + passage, "xb"),
           206: (spoken(rng, "xb", 40) + " " + passage, "xb")}
    rows += [(i, t, lang, "src1") for i, (t, lang) in odd.items()]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = {r.doc_id: r.decoded_sha256 for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(found) == set(text) | {205, 206}  # copies, near copies, texts without letters and the leaked item are gone
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    kept = text | {205: odd[205][0], 206: odd[206][0][: -len(passage) - 1]}
    for i, t in kept.items():
        decoded = tokenizer.decode(tokenizer.encode(t, add_special_tokens=False).ids, skip_special_tokens=False)
        assert found[i] == hashlib.sha256(decoded.encode()).hexdigest()


def test_filters_judge_documents_without_an_id_by_their_text(spark):
    rng = random.Random(12)
    item, clean = " ".join(words(rng, 12)), " ".join(words(rng, 40))
    rows = [(None, f"{clean} {item}", "a"), (None, clean, "b"), (1, f"x {item}", "c"), (1, clean, "d"), (2, None, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    benchmark = spark.createDataFrame([("q", item)], "item_id string, text string")
    kept = uncontaminated(docs, benchmark)
    assert kept.columns == docs.columns and {r.digest for r in kept.collect()} == {"b", "d", "e"}


def test_cutting_repeats_keeps_columns_of_the_same_name(spark):
    text = " ".join(words(random.Random(13), 60))
    docs = spark.createDataFrame([(1, text, "own"), (2, "a " + text, "own"), (None, text, "own")], "doc_id long, text string, repeats string")
    cut = without_repeats(docs)
    assert cut.columns == docs.columns and cut.where(F.col("repeats") == "own").count() == 3
    assert {r.doc_id: r.text for r in cut.collect()} == {1: text, 2: "a ", None: text}
