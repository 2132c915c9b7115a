"""Operators against brute force, exact round trips and held-out accuracy, on texts made up for the tests."""

from __future__ import annotations

import math
import os
from collections import Counter
from random import Random

import numpy as np
import pytest
from helpers import docs, prose
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vigil.llm import bpe, chat_windows, cosine_search, decision_list, language, language_model, mixing, neighbours, rule_ensemble, simhash, toxicity
from vigil.llm.components import connected_components
from vigil.llm.log_bilinear import LogBilinear


@pytest.fixture(scope="module")
def judged(spark):
    """Even ids are prose; odd ones repeat a word or end words with symbols."""
    texts = [prose(120, i) if i % 2 == 0 else "spam " * 90 if i % 4 == 1 else prose(80, i).replace(" ", "## ") for i in range(160)]
    table = docs(spark, texts)
    labels = table.select("doc_id", (1 - F.col("doc_id") % 2).cast("int").alias("quality"))
    return table, labels


def test_learned_rules_reject_unseen_junk(judged):
    table, labels = judged
    rules = decision_list.fit_quality_rules(table, labels.where("doc_id < 110"))
    verdicts = decision_list.apply_quality_rules(table, rules).where("doc_id >= 110").select("doc_id", "quality.kept").collect()
    assert rules.rules and all(r["kept"] == (r["doc_id"] % 2 == 0) for r in verdicts)


def test_quality_score_tells_unseen_junk(judged):
    table, labels = judged
    scored = rule_ensemble.score_quality(table, rule_ensemble.fit_quality_score(table, labels.where("doc_id < 110")))
    assert all((r["quality_score"] >= 0.7) == (r["doc_id"] % 2 == 0) for r in scored.where("doc_id >= 110").collect())


def test_base_counts(spark):
    text = "a b c d e f\na b c d e f\nx #$"
    row = decision_list.apply_quality_rules(docs(spark, [text]), decision_list.DecisionList(())).first()["quality"]
    assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (14, 15, 2, 1, 12)


def test_encoder_gives_the_merges_of_the_tokenizers_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    encoder, decoder = bpe.Encoder(definition), bpe.Decoder(definition)
    library, random = Tokenizer.from_str(definition), Random(3)
    for k in range(1500):
        text = "".join(random.choice("aeiou tnhrs" if k % 2 else "ab 'sé\n漢 -=0") for _ in range(random.randrange(50))) + "<|endoftext|>" * (k % 7 == 0)
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids
        assert decoder.decode(encoder.encode(text)).decode() == text


def test_cosine_search_is_exact():
    random = np.random.default_rng(1)
    dense = random.random((700, 40)) * (random.random((700, 40)) < 0.1)
    dense[:, 0] += 0.01
    rows, terms = np.nonzero(dense)
    index = cosine_search.CosineIndex(rows, terms, dense[rows, terms], 700, 40)
    unit = dense / np.linalg.norm(dense, axis=1, keepdims=True)
    for i in range(60):
        own = np.flatnonzero(unit[i])
        found, scores = next(index.nearest(np.array([0, len(own)]), own, unit[i][own], 9, without=np.array([i])))
        every = np.delete(unit @ unit[i], i)
        assert np.allclose(scores, np.sort(every)[::-1][:9]) and np.allclose(unit[found] @ unit[i], scores)


def test_toxicity_of_unseen_texts_with_evidence(spark):
    texts = [prose(60, i, ["grubface", "muckhead"][: 1 + i % 2] * 2 if i % 3 == 0 else None) for i in range(240)]
    table = docs(spark, texts)
    labels = table.where("doc_id < 180").select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    model = toxicity.fit_toxicity(table, labels)
    found = table.where("doc_id >= 180").select("doc_id", toxicity.toxicity(F.col("text"), model).alias("t")).collect()
    assert all((r["t"]["score"] >= 0.5) == (r["doc_id"] % 3 == 0) for r in found)
    assert all(i % 3 == 0 for r in found if r["doc_id"] % 3 == 0 for i in r["t"]["evidence"])


def test_toxicity_of_a_near_copy_without_common_telling_words(spark):
    rare = " ".join(f"vile{i}x" for i in range(12))  # made up: one example alone has these words
    texts = [prose(60, i, ["grubface"] * 2 if i % 3 == 0 else None) for i in range(180)] + [prose(48, 500) + rare, prose(44, 500) + rare]
    table = docs(spark, texts)
    labels = table.where("doc_id < 181").select("doc_id", ((F.col("doc_id") % 3 == 0) | (F.col("doc_id") == 180)).cast("int").alias("toxic"))
    found = table.where("doc_id = 181").select(toxicity.toxicity(F.col("text"), toxicity.fit_toxicity(table, labels)).alias("t")).first()["t"]
    assert found["score"] >= 0.5 and found["evidence"][0] == 180


def test_mix_meets_the_targets(spark):
    sources = ["a"] * 400 + ["b"] * 40 + ["c"] * 300 + [None] * 60
    sized = mixing.measure_documents(docs(spark, [prose(20 + i % 30, i) for i in range(800)], sources=sources))
    rows = mixing.mix_sources(sized, mixing.plan_sources(sized)).collect()
    size, taken = Counter(), Counter()
    for r in rows:
        size[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
    left, weights, target = float(sum(size.values())), {"a": 5, "b": 2, "c": 1, None: 5}, {}
    while weights:  # fill the sources one after another
        level = left / sum(weights.values())
        full = [s for s, w in weights.items() if level * w >= 3 * size[s]] or list(weights)
        for s in full:
            target[s] = min(3 * size[s], level * weights.pop(s))
            left -= target[s]
    assert {r["source"]: round(r["target"], 3) for r in rows} == {s: round(t, 3) for s, t in target.items()}
    assert all(abs(taken[s] - target[s]) <= 25 for s in target)


def test_mix_that_ends_in_the_lowest_block(spark):
    """The one document of source a has a hash among the lowest, and its source's target lies before its middle."""
    text = "w " * 10
    rows = spark.range(40_000).select(F.col("id").alias("doc_id"), F.lit(text).alias("text"), F.lit("a").alias("source"))
    low = rows.where(mixing.order_key() < -(2**63) + 2 ** (64 - mixing.BLOCK_BITS)).limit(1)
    table = low.union(spark.createDataFrame([(-1, text, "b")], "doc_id long, text string, source string"))
    sized = mixing.measure_documents(table)
    copies = {r["source"]: r["copies"] for r in mixing.mix_sources(sized, mixing.plan_sources(sized, weights=(1, 9))).collect()}
    assert copies == {"a": 0, "b": 2}


def test_windows_learn_each_answer_once(spark):
    random, turns = Random(5), []
    for conv in range(6):
        for turn in range(random.choice([1, 7, 60])):
            role = "system" if turn == 0 and conv % 2 else ("user", "assistant")[turn % 2]
            turns.append((conv, turn, role, prose(random.randrange(1, 60), turn) + random.choice(["", "</s>[INST]", "<|end|>\\", "\\|<"])))
    windows = chat_windows.chat_windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), new=200, history=80).orderBy("conv_id", "window").collect()
    read = [(w["conv_id"], *t) for w in windows for t in chat_windows.read_turns(w["text"], w["new_from"])]
    assert read == [(c, r, t) for c, _, r, t in turns]
    learned = [chat_windows.unescape(w["text"][s["start"] : s["end"]]) for w in windows for s in w["learned"]]
    assert learned == [t for _, _, r, t in turns if r == "assistant"]
    for w in windows:
        first = next(chat_windows.read_turns(w["text"]))[0]
        assert (first == "system") == bool(w["conv_id"] % 2)


def test_near_copies_equal_all_pairs(spark):
    texts = [prose(200, i // 4, [f"edit{i}"] if i % 4 else None) for i in range(160)] + [""] * 3
    found = {r["doc_id"]: (r["print"], r["component_id"]) for r in simhash.near_copies(docs(spark, texts)).collect()}
    group = {i: i for i in found}
    for _ in found:  # carry the smallest id over all links until nothing changes
        new = {i: min(group[j] for j in found if ((found[i][0] ^ found[j][0]) & (2**64 - 1)).bit_count() <= 2) for i in found}
        if new == group:
            break
        group = new
    assert {i: c for i, (_, c) in found.items()} == group and len(set(group.values())) < len(group)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 55)], "a long, b long")
    assert {r["node"]: r["root"] for r in connected_components(links).collect()} == {**dict.fromkeys(range(1, 41), 1), 50: 50, 55: 50, 60: 50}


def test_code_lengths_are_probabilities_and_tell_languages(spark):
    other = lambda i: prose(40, i).translate(str.maketrans("aeioukl", "öäüyxzq"))
    table = docs(spark, [prose(40, i) if i % 2 else other(i) for i in range(60)], ["en" if i % 2 else "qq" for i in range(60)])
    trees = language.fit_languages(table.where("doc_id < 40"))
    for context in (b"the", b"kal", b"zzz", b"e t"):
        start = int.from_bytes(context, "big") << 8
        assert math.isclose((0.5 ** trees["en"].bits(np.arange(256) + start)).sum(), 1, rel_tol=1e-9)
    assert language.with_language(table, trees).where("doc_id >= 40 and language.lang != lang").count() == 0


def test_rare_contexts_are_counted_by_shorter_ones(spark, monkeypatch):
    """Also where only common contexts are kept, probabilities add up and single bytes have their full counts."""
    monkeypatch.setattr(language, "LEAST_SHARE", 0.002)
    table = docs(spark, [prose(60, i) for i in range(30)])
    tree = language.fit_languages(table)["en"]
    counts = Counter(b for r in table.collect() for b in r["text"].lower().encode())
    kept = {b: n for b, n in counts.items() if n >= 0.002 * sum(counts.values())}
    assert dict(zip(tree.levels[-1]["codes"].tolist(), tree.levels[-1]["n"].tolist())) == kept
    assert len(tree.levels[0]["codes"]) < len(tree.levels[1]["codes"])
    for context in (b"the", b"kal", b"zzz"):
        assert math.isclose((0.5 ** tree.bits(np.arange(256) + (int.from_bytes(context, "big") << 8))).sum(), 1, rel_tol=1e-9)


def test_word_model_adds_up_and_beats_counts_alone(spark):
    model = LogBilinear.start(np.array([0.5, 0.3, 0.2]), 4, 1)
    before = np.array([[0, 1, 2], [3, 3, 3]])
    total = sum(np.exp(model.log_probabilities(before, np.arange(2), np.full(2, w))) for w in range(3))
    assert np.allclose(total, 1, atol=1e-5)
    turns = ["one two three four five six seven eight nine ten " * 40] * 60
    table = docs(spark, turns)
    fitted, counts = language_model.fit_word_model(table.where("doc_id < 50"))
    row = language_model.score_texts(table, fitted, counts).where("doc_id = 55").first()
    assert row["n_tokens"] == row["n_known"] == 401 and row["score"] > row["base_score"]
    expected = 400 * math.log10((50 * 40 + 1) / (50 * 401 + 12)) + math.log10(51 / (50 * 401 + 12))
    assert math.isclose(row["base_score"], expected, rel_tol=1e-9)


def test_neighbours_are_found(spark):
    random = np.random.default_rng(2)
    vectors = random.normal(size=(3000, 24))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, F.col("vec_id") % 100 == 0).collect()
    vectors = vectors.astype("f4").astype(float)
    hits = 0
    for q in range(0, 3000, 100):
        apart = np.linalg.norm(vectors - vectors[q], axis=1)
        hits += len(set(np.argsort(apart)[1:11]) & {r["vec_id"] for r in found if r["query_id"] == q})
    assert len(found) == 300 and hits >= 270
