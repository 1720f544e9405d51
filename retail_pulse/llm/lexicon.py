"""BPE encoding through a lexicon of frequent words, and decoding.

The corpus's most frequent words are encoded once and compiled into a minimal acyclic transducer: an
automaton over UTF-8 bytes that shares prefixes and suffixes, whose arc outputs add up to the word's
number in a table of token ids. The file is memory-mapped by every worker. Words it does not hold are
merged exactly by the tokenizer itself, so the lexicon's size changes the speed only, never the ids.
A word here is what the vocabulary merges as one: lower-case letters, a digit or a run of punctuation.

This fits vocabularies that drop white space: their tokens never cross a space or line end.

Null and empty texts have no ids and decode to an empty text. Repeated rows stay. An empty table
gives an empty result; other columns are not read.
"""

from __future__ import annotations

import mmap
import os
import re
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir
from .common import NewFile, map_batches, staged, texts
from .importance_resampling import kth_largest
from .wordpieces import UNUSUAL, PieceIds, byte_letters, tokenizer

# Words in the lexicon and the longest of them; both bound what the driver gathers.
WORDS, LONGEST = 1 << 16, 64
HEADER = 4
# How lower-case vocabularies with word ends split a text of the characters that UNUSUAL leaves.
WORD_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\s\w]|_)+")


def split_spaces(text: str) -> list[str]:
    """The parts between spaces and line ends, each with its punctuation."""
    return text.replace("\n", " ").split(" ")


def split_words(part: str) -> list[str]:
    """The words of a part; one with characters that UNUSUAL finds stays whole."""
    return [part] if UNUSUAL.search(part) else WORD_PIECES.findall(part.lower())


def frequent_words(docs: DataFrame, words: int = WORDS) -> list[str]:
    """The most frequent words of the whole corpus, at most ``words``, in byte order.

    Words tied at the end of the list are left out together.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def flush():
            kept: Counter = Counter()
            for part, n in found.items():
                for word in split_words(part):
                    if 0 < len(word) <= LONGEST:
                        kept[word] += n
            found.clear()
            return pa.RecordBatch.from_pydict({"word": pa.array(kept, pa.string()), "n": pa.array(kept.values(), pa.int64())})

        for batch in batches:
            for text in texts(batch["text"]):
                found.update(split_spaces(text))
                if len(found) > 1 << 19:
                    yield flush()
        yield flush()

    counts = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = staged(counts.where("n > 1"), "word-counts")
    least = kth_largest(counts, "n", words + 1) if counts.count() > words else 0
    return sorted((r["word"] for r in counts.where(F.col("n") > least).select("word").collect()), key=str.encode)


def compile_lexicon(words: list[str], ids: list[bytes]) -> bytes:
    """The transducer of ``words`` (in byte order, none twice) with their token ids.

    Layout, all uint32: HEADER numbers (states, arcs, words, tokens); per state its first arc and
    whether a word ends there; per arc the next state and the output; per word the start of its ids;
    the ids; then one byte per arc, its label.
    """
    known: dict[tuple, int] = {}
    states: list[tuple] = []
    ends: list[int] = []  # words that end in or below each state

    def settle(node: list) -> int:
        """The number of the state with the same continuations, made if it is new."""
        key = (node[0], *node[1])
        if key not in known:
            known[key] = len(states)
            states.append(key)
            ends.append(node[0] + sum(ends[s] for _, s in node[1]))
        return known[key]

    path: list[list] = [[0, []]]  # open nodes: whether a word ends here, and the finished arcs
    last = b""
    for word in [*map(str.encode, words), None]:
        shared = 0 if word is None else len(os.path.commonprefix([last, word]))
        while len(path) > shared + 1:
            done = settle(path.pop())
            path[-1][1].append((last[len(path) - 1], done))
        if word is not None:
            path += [[0, []] for _ in word[shared:]]
            path[-1][0] = 1
            last = word
    root = settle(path[0])
    first, final, target, output, labels = [], [], [], [], bytearray()
    for key in states:
        first.append(len(labels))
        final.append(key[0])
        passed = key[0]
        for label, state in key[1:]:
            labels.append(label)
            target.append(state)
            output.append(passed)
            passed += ends[state]
    starts = np.cumsum([0, *map(len, ids)]) // 4
    assert root == len(states) - 1
    parts = ([len(states), len(labels), len(words), starts[-1]], [*first, len(labels)], final, target, output, starts)
    return b"".join(np.array(p, "<u4").tobytes() for p in parts) + b"".join(ids) + bytes(labels)


class Lexicon:
    """Looks words up in a memory-mapped transducer."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            self.bytes = mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ)
        states, arcs, words, tokens = np.frombuffer(self.bytes, "<u4", HEADER).tolist()
        at, cut = HEADER, []
        for size in (states + 1, states, arcs, arcs, words + 1, tokens):
            cut.append(memoryview(self.bytes)[4 * at : 4 * (at + size)].cast("I"))
            at += size
        self.first, self.final, self.target, self.output, self.starts, self.ids = cut
        self.labels, self.root = 4 * at, states - 1

    def get(self, word: str) -> bytes | None:
        """The word's token ids, or None if the lexicon does not hold it."""
        state, number, labels = self.root, 0, self.labels
        for byte in word.encode():
            arc = self.bytes.find(byte.to_bytes(), labels + self.first[state], labels + self.first[state + 1]) - labels
            if arc < 0:
                return None
            number += self.output[arc]
            state = self.target[arc]
        return self.ids[self.starts[number] : self.starts[number + 1]].tobytes() if self.final[state] else None


class LexiconEncoder:
    """Token ids of whole texts: from the lexicon, else merged by the tokenizer."""

    def __init__(self, vocabulary: str, lexicon: str):
        self.tokenizer, self.lexicon = tokenizer(vocabulary), Lexicon(lexicon)
        self.merger, self.letters = self.tokenizer.model, byte_letters()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.parts, self.words = PieceIds(self.part), PieceIds(self.word)

    def part(self, part: str) -> bytes:
        if any(s in part for s in self.special):
            return encode_word(self.tokenizer, part)
        return b"".join(map(self.words.__getitem__, split_words(part)))

    def word(self, word: str) -> bytes:
        found = self.lexicon.get(word)
        return self.merged(word) if found is None else found

    def merged(self, word: str) -> bytes:
        """The tokenizer's own merges; for Latin letters its model is enough, for others it runs in full."""
        if UNUSUAL.search(word):
            return encode_word(self.tokenizer, word)
        spelled = word.encode().decode("latin-1").translate(self.letters)
        return np.array([t.id for t in self.merger.tokenize(spelled)], "<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        if UNUSUAL.search(text) or any(s in text for s in self.special):
            return b"".join(map(self.parts.__getitem__, split_spaces(text)))
        return b"".join(map(self.words.__getitem__, WORD_PIECES.findall(text.lower())))


def encode_word(tokens, word: str) -> bytes:
    return np.array(tokens.encode(word, add_special_tokens=False).ids, "<u4").tobytes()


@lru_cache(maxsize=2)
def lexicon_encoder(vocabulary: str, lexicon: str) -> LexiconEncoder:
    return LexiconEncoder(vocabulary, lexicon)


@lru_cache(maxsize=2)
def token_texts(vocabulary: str) -> pa.Array:
    tokens = tokenizer(vocabulary)
    return pa.array([tokens.id_to_token(i) for i in range(tokens.get_vocab_size())], pa.large_string())


def spaced_tokens(ids: pa.Array, pieces: pa.Array) -> pa.Array:
    """Each row's token texts with spaces between."""
    ends = np.cumsum([0, *(len(i) // 4 for i in ids.to_pylist())])
    tokens = pieces.take(pa.array(np.frombuffer(b"".join(ids.to_pylist()), "<u4")))
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), tokens), pa.scalar(" ", pieces.type))


def publish_lexicon(docs: DataFrame, vocabulary: str, words: int = WORDS) -> str:
    """Build the corpus's lexicon and send it to every machine; returns its name among Spark's files."""
    spark = docs.sparkSession
    frequent = frequent_words(docs, words)
    tokens = tokenizer(vocabulary)
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    path = f"{work_dir(spark, 'lexicon')}/{name}"
    with NewFile(path) as out:
        out.write(compile_lexicon(frequent, [encode_word(tokens, w) for w in frequent]))
    spark.sparkContext.addFile(path)
    return name


def encode(docs: DataFrame, vocabulary: str, words: int = WORDS) -> DataFrame:
    """doc_id and ids: the token ids of the whole text, as little-endian unsigned 32-bit integers."""
    name = publish_lexicon(docs, vocabulary, words)

    def work(batch: pa.RecordBatch) -> dict:
        encoder = lexicon_encoder(vocabulary, SparkFiles.get(name))
        return {"doc_id": batch["doc_id"], "ids": list(map(encoder, texts(batch["text"])))}

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), work, "doc_id long, ids binary")


def decoded(ids: pa.Array, vocabulary: str) -> pa.Array:
    """The texts that the vocabulary's own decoder makes of the ids, special tokens included."""
    tokens = tokenizer(vocabulary)
    if tokens.decoder is None:  # token texts with spaces between
        return spaced_tokens(ids, token_texts(vocabulary)).cast(pa.string())
    return pa.array([tokens.decode(np.frombuffer(i, "<u4").tolist(), skip_special_tokens=False) for i in ids.to_pylist()], pa.string())


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, ids and ``decoded``, the text that they stand for."""

    def work(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch["doc_id"], "ids": batch["ids"], "decoded": decoded(batch["ids"], vocabulary)}

    return map_batches(encoded, work, "doc_id long, ids binary, decoded string", rows=500)


def round_trip(docs: DataFrame, vocabulary: str, words: int = WORDS) -> DataFrame:
    """doc_id, ids and ``decoded`` in one pass, so that each task needs a single Python worker."""
    name = publish_lexicon(docs, vocabulary, words)

    def work(batch: pa.RecordBatch) -> dict:
        encoder = lexicon_encoder(vocabulary, SparkFiles.get(name))
        ids = pa.array(map(encoder, texts(batch["text"])), pa.binary())
        return {"doc_id": batch["doc_id"], "ids": ids, "decoded": decoded(ids, vocabulary)}

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), work, "doc_id long, ids binary, decoded string", rows=500)


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, n_tokens, and SHA-256 of the ids and of the decoded text."""
    return round_trip(docs, vocabulary).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
