"""Made-up documents for the tests, with copies, near copies, shared passages and odd rows."""

import random

DOCUMENTS = "doc_id long, text string, n_words string, bits int, low int"


def words(rng: random.Random, count: int) -> list[str]:
    parts = ["ba", "lo", "tri", "né", "ku", "ssa", "mi", "dor", "en", "ü"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(count)]


def documents(seed: int = 1) -> list[tuple[int, str | None]]:
    """Invented texts; ids are not in the order of the rows."""
    rng = random.Random(seed)
    passage = " ".join(words(rng, 45))
    texts: list[str | None] = [None, "", "  \n ", "One", "two Words", "x" * 350, "ab" * 200]
    for i in range(40):
        own = words(rng, rng.randint(5, 90))
        at = rng.randrange(len(own))
        texts.append(" ".join(own[:at] + [passage[i % 7 :]] * (i % 3 == 0) + own[at:]))
    texts += [texts[10], texts[10], texts[12] + " more", texts[13].replace(" ", "  ", 3), " ".join(words(rng, 4000))]
    texts += [texts[-1].replace("lo", "LO", 2), "a<|endoftext|>b <|startoftext|> c", "tab\there\n\n  two", "naïve “quotes” ﬁ 漢字 😀 é"]
    rows = [(i * 7 % len(texts) if len(texts) % 7 else i, t) for i, t in enumerate(texts)]
    return rows


def frame(spark, rows):
    """The rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "own", 1, 2) for i, t in rows], DOCUMENTS).repartition(5)
