import hashlib
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from rows import documents, frame, words
from tokenizers import Tokenizer

from retail_pulse.llm import decontamination, lexicon, repeated_passages, simhash, token_records
from retail_pulse.llm.common import tokenizer_file
from retail_pulse.llm.wordpieces import SpacedEncoder

WORD, BYTE = "word_bpe_49k.json", "byte_bpe_50k.json"


def by_id(df):
    rows = [r.asDict() for r in df.collect()]
    assert len({r["doc_id"] for r in rows}) == len(rows)
    return {r["doc_id"]: r for r in rows}


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


# near duplicates


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_pairwise_comparison(spark):
    rows = documents()
    prints = {i: plain_fingerprint(t) for i, t in rows}
    component = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    component[a] = component[b] = min(component[a], component[b])
    found = by_id(simhash.near_duplicates(frame(spark, rows)))
    assert {i: int(r["fingerprint"], 16) for i, r in found.items()} == prints
    assert {i: r["component_id"] for i, r in found.items()} == component
    kept = simhash.without_near_copies(frame(spark, rows))
    assert {r.doc_id for r in kept.collect()} == set(component.values()) and kept.columns == frame(spark, rows).columns


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_bit_sliced_comparison_finds_all_pairs(radius):
    rng = np.random.default_rng(radius)
    base = rng.integers(0, 1 << 63, 9, np.uint64)
    sizes = np.array([70, 5, 2])
    prints = base[rng.integers(0, 9, 77)] ^ (np.uint64(1) << rng.integers(0, 64, 77, np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 77, np.uint64))
    bucket = np.repeat(range(3), sizes)
    expected = {(i, j) for i in range(77) for j in range(i + 1, 77) if bucket[i] == bucket[j] and int(prints[i] ^ prints[j]).bit_count() <= radius}
    assert set(zip(*map(np.ndarray.tolist, simhash.near_pairs(prints, sizes, radius)))) == expected


def test_links_join_buckets_over_batches(spark):
    """A chain of fingerprints one bit apart is one component."""
    rows = [(i, (1 << i) - 1) for i in range(60)] + [(100, 0b1010101 << 40)]
    groups = spark.createDataFrame(rows, "node long, bits long")
    found = {(r.a, r.b) for r in simhash.links(groups).collect()}
    reached = simhash.smallest_reachable(101, *np.array(sorted(found)).T)
    assert set(reached[:60]) == {0} and reached[100] == 100


# benchmark passages


def plain_contamination(text, items, window=10):
    lower = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, named = lower(text), set(), set()
    for item, item_text in items:
        own = lower(item_text)
        size = min(window, len(own))
        for w in {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if size else ():
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) == w:
                    hit |= set(range(i, i + size))
                    named |= {str(item)} - {"None"}
    return {"n_words": len(words), "n_hit": len(hit), "n_items": len(named),
            "items_sha256": sha256(",".join(sorted(named)).encode()), "contaminated": bool(hit)}


@pytest.mark.parametrize("most_bits", [28, 15])
def test_contamination_equals_word_by_word_search(spark, monkeypatch, most_bits):
    monkeypatch.setattr(decontamination, "MOST_BITS", most_bits)
    rows = documents()
    long = [t for _, t in rows if t and len(t.split()) > 40]
    items = [(1, " ".join(long[0].split()[5:30]).upper() + "!"), (2, " ".join(long[3].split()[:12])), (3, long[3]), (4, None), (5, "..."),
             (6, "two, words"), (7, "ONE"), (8, " ".join(long[6].split()[-10:])), (9, "never seen in any document at all here now then"), (10, long[3]), (None, " ".join(long[2].split()[3:16])), (None, "two words"), (10, long[3])]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    found = decontamination.contamination(frame(spark, rows), benchmark)
    assert sum(r.contaminated for r in found.collect()) > 3
    expected = {i: plain_contamination(t, items) for i, t in rows}
    digests = by_id(decontamination.contamination_digests(frame(spark, rows), benchmark))
    assert {i: {k: r[k] for k in expected[i]} for i, r in digests.items()} == expected
    assert {i: (r["n_hit"], len(r["items"])) for i, r in by_id(found).items()} == {i: (e["n_hit"], e["n_items"]) for i, e in expected.items()}
    kept = {r.doc_id for r in decontamination.uncontaminated(frame(spark, rows), benchmark).collect()}
    assert kept == {i for i, e in expected.items() if not e["contaminated"]}


def test_words_of_long_texts_are_hashed_piece_by_piece(monkeypatch):
    texts = pa.array(["x", "One two,three", None, "", "two three ONE\ttwo", "é" * 9000 + " two", "  "] + [t for _, t in documents()])[1:]
    whole = decontamination.words_of(texts)
    monkeypatch.setattr(decontamination, "SLICE_BYTES", 7)
    pieces = decontamination.words_of(texts)
    assert (whole.hashes == pieces.hashes).all()
    found = [whole.joined(i, i + 1) for i in range(len(whole.starts))]
    assert found[:8] == ["one", "two", "three", "two", "three", "one", "two", "é" * 9000]
    assert len(set(whole.hashes.tolist())) == len(set(found)) == len(set(zip(whole.hashes.tolist(), found)))


def test_contamination_of_a_very_long_text(spark):
    rng = random.Random(15)
    item, filler = " ".join(words(rng, 12)), " ".join(words(rng, 1000)) + "\n"
    docs = spark.createDataFrame([(1, filler * 2000 + item + " " + filler * 1000), (2, "x" * (20 << 20))], "doc_id long, text string")
    found = by_id(decontamination.contamination(docs, spark.createDataFrame([("q", item)], "item_id string, text string")))
    assert (found[1]["n_words"], found[1]["n_hit"], found[1]["items"]) == (3000 * 1000 + 12, 12, ["q"])
    assert (found[2]["n_words"], found[2]["n_hit"]) == (1, 0)


def test_contamination_without_a_benchmark(spark):
    found = decontamination.contamination(frame(spark, documents()), spark.createDataFrame([], "item_id long, text string"))
    assert not any(r.contaminated for r in found.collect())


# tokens


def test_lexicon_tokens_equal_the_tokenizer(spark):
    tokens, rows = Tokenizer.from_file(tokenizer_file(WORD)), documents()
    found = by_id(lexicon.token_digests(frame(spark, rows), tokenizer_file(WORD)))
    for i, text in rows:
        ids = tokens.encode(text or "", add_special_tokens=False).ids
        assert found[i]["n_tokens"] == len(ids), text
        assert found[i]["ids_sha256"] == sha256(np.array(ids, "<u4").tobytes())
        assert found[i]["decoded_sha256"] == sha256(tokens.decode(ids, skip_special_tokens=False).encode())


def test_lexicon_holds_its_words_and_no_others(tmp_path):
    words = sorted({"", "a", "ab", "abé", "b", "bab", "cab", "cabé", "nations", "rations", "ration"}, key=str.encode)
    ids = [np.arange(i % 3 + 1, dtype="<u4").tobytes() + bytes([i, 0, 0, 0]) for i in range(len(words))]
    path = tmp_path / "lexicon"
    path.write_bytes(lexicon.compile_lexicon(words, ids))
    book = lexicon.Lexicon(str(path))
    assert [book.get(w) for w in words] == ids
    assert [book.get(w) for w in ("ba", "nation", "é", "abéb", "rationsx")] == [None] * 5
    assert len(book.final) < len({w.encode()[:i] for w in words for i in range(len(w.encode()) + 1)})  # suffixes are shared


def test_new_words_are_merged_like_the_tokenizer_does(tmp_path):
    (tmp_path / "none").write_bytes(lexicon.compile_lexicon([], []))
    encode, tokens, rng = lexicon.LexiconEncoder(tokenizer_file(WORD), str(tmp_path / "none")), Tokenizer.from_file(tokenizer_file(WORD)), random.Random(9)
    letters = [*map(chr, range(1, 0x250)), *"abcdefgh'ST1!_" * 40, *" \n\t" * 30, *"漢é😀\u3000\u0301"]
    for text in ["".join(rng.choices(letters, k=50)) for _ in range(3000)] + ["WE'LL!! don't", "x<|endoftext|>y", ""] + letters:
        assert np.frombuffer(encode(text), "<u4").tolist() == tokens.encode(text, add_special_tokens=False).ids, text


def test_token_records_round_trip(spark, tmp_path):
    vocabulary, rows = tokenizer_file(BYTE), sorted(documents())
    tokens, width = Tokenizer.from_file(vocabulary), token_records.id_width(vocabulary)
    files = token_records.write_records(frame(spark, rows), vocabulary, str(tmp_path))
    found = by_id(token_records.record_digests(token_records.read_records(files, width), width))
    start = 0
    for i, text in rows:
        ids = [*tokens.encode(text or "", add_special_tokens=False).ids, 0]
        assert found[i] == {"doc_id": i, "start": start, "n_tokens": len(ids), "ids_crc32": zlib.crc32(np.array(ids, "<u4").tobytes())}
        start += len(ids)
    name = files.first().file
    offsets, data = np.fromfile(f"{name}.index", "<u8"), open(name, "rb").read()
    with open(name, "rb") as stream:
        stored = [r for part in token_records.records(stream) for r in part]
    assert [data[o + 12 : o + 12 + int.from_bytes(data[o : o + 8], "little")] for o in offsets] == stored
    (tmp_path / "damaged").write_bytes(data[:40] + bytes([data[40] ^ 1]) + data[41:])
    with pytest.raises(ValueError), open(tmp_path / "damaged", "rb") as stream:
        list(token_records.records(stream))


def test_spaced_encoder_equals_the_tokenizer():
    path = tokenizer_file(BYTE)
    encode, tokens, rng = SpacedEncoder(path), Tokenizer.from_file(path), random.Random(4)
    letters = [*map(chr, range(0x250)), *" \n\t" * 99, *"ab1'!" * 40, *"漢é😀\u3000"]
    texts = ["".join(rng.choices(letters, k=60)) for _ in range(3000)] + ["a " + c + " b" for c in letters]
    texts += ["it's  we'll\n 'tis\n\n  x ", "word " * 30, "x<|endoftext|> y \n <|endoftext|>", " ", "", "a   b \n c"]
    for text in texts:
        assert np.frombuffer(encode(text), "<u4").tolist() == tokens.encode(text, add_special_tokens=False).ids, text


def test_checksums_are_crc32c():
    assert token_records.crc32c([b"123456789", bytes(32), b"\xff" * 32]).tolist() == [0xE3069283, 0x8A9136AA, 0x62A8AB43]
    data = np.random.default_rng(1).bytes(3000)
    table = token_records.crc_tables()[0]
    for size in (4, 255, 256, 257, 3000):
        state = 0xFFFFFFFF
        for byte in data[:size]:
            state = int(table[(state ^ byte) & 255]) ^ state >> 8
        assert token_records.crc32c([data[:size], b"1234"])[0] == state ^ 0xFFFFFFFF


# repeated passages


def plain_removal(rows, length=100):
    seen, out = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        inside = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - length + 1):
            part = data[at : at + length]
            if part in seen:
                inside[at : at + length] = True
            seen.add(part)
        kept = bytes(b for b, r in zip(data, inside) if not r)
        spans = int((inside[1:] < inside[:-1]).sum())
        out[i] = {"doc_id": i, "n_bytes": len(data), "n_removed": int(inside.sum()), "n_spans": spans, "kept_sha256": sha256(kept)}
    return out


@pytest.mark.parametrize("seed, crowd", [(1, 1 << 16), (2, 1 << 16), (1, 2), (2, 5)])
def test_removed_passages_equal_exhaustive_search(spark, seed, crowd):
    rows = documents(seed)
    batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 10000 if crowd > 5 else 4)  # runs go over several batches
    try:
        found = by_id(repeated_passages.removal_digests(frame(spark, rows), crowd))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    expected = plain_removal(rows)
    assert sum(r["n_spans"] > 0 for r in expected.values()) > 10
    assert found == expected


def test_a_string_in_most_documents_is_spread_over_the_tasks(spark):
    """One passage between different words in every document: its sampled strings do not meet in one task."""
    rng = random.Random(3)
    passage = " ".join(words(rng, 40))
    rows = [(i, f"{i * 7919} {passage} {i * 104729}") for i in range(400)]
    positions = repeated_passages.sampled_positions(frame(spark, rows))
    own_task = positions.where(F.col("known") == repeated_passages.OPEN).groupBy("gram").count()
    assert own_task.agg(F.max("count")).first()[0] <= 2 * 5  # two from each of the five batches
    assert by_id(repeated_passages.removal_digests(frame(spark, rows))) == plain_removal(rows)


def test_cut_documents_keep_their_columns(spark):
    rows = documents()
    docs = frame(spark, rows).selectExpr("doc_id", "text", "low", "length(text) as n_chars")
    cut = repeated_passages.without_repeats(docs)
    assert cut.columns == docs.columns
    found, expected = by_id(cut), plain_removal(rows)
    for i, text in rows:
        if not expected[i]["n_removed"]:
            assert found[i]["text"] == text
        else:
            assert len(found[i]["text"].encode()) <= expected[i]["n_bytes"] - expected[i]["n_removed"]
        assert found[i]["n_chars"] == (None if found[i]["text"] is None else len(found[i]["text"]))


# every operator on an empty table


def test_empty_tables(spark):
    empty = frame(spark, [])
    benchmark = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    for found in (simhash.near_duplicates(empty), decontamination.contamination_digests(empty, benchmark),
                  lexicon.token_digests(empty, tokenizer_file(WORD)), repeated_passages.removal_digests(empty)):
        assert found.count() == 0 and "doc_id" in found.columns
