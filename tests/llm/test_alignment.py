"""Aligned tokens against the tokenizer libraries and plain loops."""

from __future__ import annotations

import os
from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from helpers import docs, odd
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vigil.llm import token_alignment
from vigil.llm.bpe import byte_characters

#: Made up: white space of all kinds, special tokens' names, characters that one tokenizer changes, and long runs.
TEXTS = [None, "", " ", "a ", "a  b\n\n c\n  d \t e　f g", "<|endoftext|> <s> </s>", "▁ x", "漢字かな 한국어 é 😀", "=" * 3000, "x" * 3000, " " * 3000, "\x00 a\x1cb", "a\r\n b;\r\n", " x \x85y", "﻿abc"]
PARTS = ["ab", " ", "  ", "\n", "é", "漢", "-=", "'s", "0", "the ", " of", "\t", " ", "xyz", "​", "　", "▁"]


@pytest.fixture(scope="module")
def tokenizers(spark):
    place = os.environ["TOKENIZER_DIR"]
    return token_alignment.read_tokenizers(spark, os.path.join(place, "byte_bpe_50k.json"), os.path.join(place, "piece_bpe_32k.model"))


def plain(aligner: token_alignment.Aligner, library: Tokenizer, text: str | None):
    """Groups and links of one text, from the libraries' tokens and the offsets where both sides end."""
    if not text:
        return "", {}
    to_byte = byte_characters()
    a = [(i, bytes(to_byte[c] for c in library.id_to_token(i))) for i in library.encode(f" {text}", add_special_tokens=False).ids]
    b = [(i, aligner.b.bytes[i]) for i in aligner.b.model.encode(text)]
    if any(b"".join(t for _, t in side) != f" {text}".encode() for side in (a, b)):
        return "", {}
    ends = []
    for side in (a, b):
        at = 0
        ends.append([at := at + len(t) for _, t in side])
    groups, links, start = [], Counter(), 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        own = [[i for (i, _), e in zip(side, e_s) if start < e <= end] for side, e_s in zip((a, b), ends)]
        groups.append("|".join(",".join(map(str, ids)) for ids in own))
        links.update((i << 32) | j for i in own[0] for j in own[1])
        start = end
    return ";".join(groups), links


def test_groups_and_links_equal_a_plain_loop(tokenizers):
    aligner, random = token_alignment.Aligner(*tokenizers), Random(1)
    library = Tokenizer.from_str(tokenizers[0])
    library.encode_special_tokens = True
    texts = TEXTS + ["".join(random.choice(PARTS) for _ in range(random.randrange(60))) for _ in range(800)]
    for part in (texts[:300], texts[200:], []):  # the second part meets cuts that are known already
        found = aligner.align(pa.array(part, pa.large_string()).fill_null("")).to_pylist()
        for text, row in zip(part, found, strict=True):
            groups, links = plain(aligner, library, text)
            assert (row["groups"], dict(zip(row["pairs"], row["times"]))) == (groups, links), text
            assert row["n_groups"] == groups.count("|") and row["n_links"] == sum(links.values())


def test_links_are_rated_by_the_documents_that_hold_them(spark, tokenizers):
    texts = ["one two three", "one two", "One, two;three", None, "onetwo three three", "one two"]
    aligned = docs(spark, texts).withColumn("row", F.lit("mine")).select("doc_id", "row", token_alignment.align(F.col("text"), tokenizers).alias("t")).select("doc_id", "row", "t.*")
    held = {r["doc_id"]: dict(zip(r["pairs"], r["times"])) for r in aligned.collect()}
    counts = Counter(pair for links in held.values() for pair in links)
    most = Counter()
    for pair, n in counts.items():
        most[pair >> 32] = max(most[pair >> 32], n)
    rated = {r["doc_id"]: (r["count_sum"], r["n_best"]) for r in token_alignment.rate_links(aligned).collect()}
    assert rated == {i: (sum(n * counts[p] for p, n in links.items()), sum(n for p, n in links.items() if counts[p] == most[p >> 32])) for i, links in held.items()}


def test_odd_and_empty_tables(spark, tokenizers):
    for table in (odd(spark), odd(spark).limit(0)):
        aligned = table.withColumn("t", token_alignment.align(F.col("text"), tokenizers)).select(*table.columns, "t.pairs", "t.times")
        rated = token_alignment.rate_links(aligned)
        assert rated.columns == [*table.columns, "count_sum", "n_best"] and rated.count() == table.count()
