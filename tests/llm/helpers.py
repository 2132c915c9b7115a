"""Small document tables for the tests of training-data operators. All texts are made up for the tests."""

from __future__ import annotations

from random import Random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
COMMON = "the of and to in is that for it was on with as be at by this from or an are not but had his they".split()


def prose(words: int, seed: int, extra: list[str] | None = None) -> str:
    """Sentences of common and invented words, with `extra` words strewn in."""
    random = Random(seed)
    parts = [random.choice(COMMON) if random.random() < 0.5 else "".join(random.choice("ka lo mi ren tu sa del".split()) for _ in range(3)) for _ in range(words)]
    for word in extra or []:
        parts[random.randrange(len(parts))] = word
    return "\n".join(" ".join(parts[i : i + 12]) + "." for i in range(0, words, 12))


def docs(spark, texts, langs=None, sources=None):
    """One document for each text, with ids from 0."""
    langs, sources = langs or ["en"] * len(texts), sources or ["a"] * len(texts)
    return spark.createDataFrame([(i, t, langs[i], sources[i], len(t or "")) for i, t in enumerate(texts)], DOCS)


#: Texts that are null, empty, blank, very long, without letters, repeated, or hold odd characters.
ODD_TEXTS = [None, "", " \n\t ", "word " * 60_000, "x" * 200_000, "123 456 !!", "same text here", "same text here", "   \x00 \U0001f600 é", "<|endoftext|> a\\b"]


def odd(spark):
    """Documents with odd texts, null ids, tags and sources, a repeated row, and columns named as operators name theirs."""
    rows = [(i, t, None if i % 2 else "en", None if i % 3 else "b", i) for i, t in enumerate(ODD_TEXTS)]
    rows += [(None, "no id at all", None, None, None), rows[6], rows[6]]
    table = spark.createDataFrame(rows, DOCS)
    for name in ("quality", "Quality_Score", "statistics", "token_ids", "n_tokens", "language", "print", "place", "mix_key", "copies", "size", "score", "key", "target"):
        table = table.selectExpr("*", f"'mine' as `{name}`")
    return table
