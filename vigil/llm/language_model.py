"""Scoring texts with a word model: counts over the whole corpus, and a log-bilinear model of the commonest words.

The commonest words are classes of their own, and all others share class 0. The probability of a word is that of its
class after the three words before, times, within class 0, its smoothed share of that class. So the probabilities of all
words after any context add up to 1, with one part for all words that training never saw.

Counts of common words travel to the tasks: a word is common from a fixed share of all tokens on, so there are at most
1 / COMMON_SHARE. The rest of the tokens are joined with the table of counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.log_bilinear import CONTEXT, LogBilinear, Trainer
from vigil.llm.words import Words, chunks, split_words
from vigil.session import materialize

#: Words with a class of their own, and the size of their vectors.
CLASSES, VECTOR = 512, 24
COMMON_SHARE = 1e-6
#: The end of a text is a token, written as a word that no text holds.
END = ""


def tokens(texts: pa.Array) -> Words:
    """Lower-cased words of each text and its end."""
    words = split_words(texts, lower=True)
    codes = np.insert(words.codes, words.bounds[1:], len(words.distinct))
    return Words(codes, words.bounds + np.arange(len(words.bounds)), pa.concat_arrays([words.distinct, pa.array([END], words.distinct.type)]))


def count_tokens(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n) over all whole texts; nulls count as empty texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch.column(0)):
                found = tokens(part)
                n = np.bincount(found.codes, minlength=len(found.distinct))
                yield pa.RecordBatch.from_arrays([found.distinct.cast(pa.string()), pa.array(n)], ["word", "n"])

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class WordModel:
    """Common words by falling count, totals of all words and of those in class 0, and the model of the classes."""

    words: pa.Array
    counts: np.ndarray
    total: int
    distinct: int
    rest_total: int
    rest_distinct: int
    network: LogBilinear

    def places(self, distinct: pa.Array) -> np.ndarray:
        """Place of each word among the common ones, or -1."""
        return pc.fill_null(pc.index_in(distinct, value_set=self.words), -1).to_numpy()

    def classes(self, places: np.ndarray) -> np.ndarray:
        return np.where((places >= 0) & (places < self.network.classes - 1), places + 1, 0)


def contexts(classes: np.ndarray, bounds: np.ndarray, outside: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of CONTEXT classes that stand before a token, and which of them each token has."""
    place = np.arange(len(classes)) - np.repeat(bounds[:-1], np.diff(bounds))
    key = np.zeros(len(classes), np.int64)
    for back in range(1, CONTEXT + 1):
        before = np.full(len(classes), outside)
        before[back:] = classes[:-back]
        key = key * (outside + 1) + np.where(place >= back, before, outside)
    coded = pa.array(key).dictionary_encode()
    keys = coded.dictionary.to_numpy()
    columns = [keys // (outside + 1) ** (CONTEXT - 1 - i) % (outside + 1) for i in range(CONTEXT)]
    return np.column_stack(columns), coded.indices.to_numpy()


def fit_word_model(docs: DataFrame, text: str = "text", classes: int = CLASSES, seed: int = 7) -> tuple[WordModel, DataFrame]:
    """Learn from all whole texts; returns the model and the table of counts, which scoring joins rare words with.

    The class model is trained where the texts are: each task makes one pass over its own, from a common start, and the
    results are averaged by the number of tokens.
    """
    counts = materialize(count_tokens(docs, text))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = counts.where(F.col("n") >= COMMON_SHARE * total).orderBy(F.desc("n"), "word").toArrow()
    words, n = common["word"].combine_chunks().cast(pa.large_string()), common["n"].to_numpy()
    own = n[: classes - 1]
    rest = total - int(own.sum())
    shares = np.concatenate(([rest + 1], own)) / (total + 1)
    start = LogBilinear.start(shares, VECTOR, seed)
    model = WordModel(words, n, total, distinct, rest, distinct - len(own), start)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer, seen = Trainer(start, shares / shares.sum(), seed), 0
        for batch in batches:
            for part in chunks(batch.column(0)):
                found = tokens(part)
                targets = model.classes(model.places(found.distinct))[found.codes]
                before, which = contexts(targets, found.bounds, start.classes)
                pairs = pa.array(which.astype(np.int64) * start.classes + targets).dictionary_encode()
                keys, times = pairs.dictionary.to_numpy(), np.bincount(pairs.indices.to_numpy())
                trainer.learn(before[keys // start.classes], keys % start.classes, times.astype(float))
                seen += len(targets)
        if seen:
            values = trainer.model.flat().astype(float)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values * seen), pa.array(np.full(len(values), seen))], ["i", "value", "seen"])

    trained = docs.select(text).mapInArrow(train, "i long, value double, seen long").groupBy("i").agg((F.sum("value") / F.sum("seen")).alias("value"))
    values = trained.orderBy("i").toArrow()["value"].to_numpy()
    model.network = start.filled(values) if len(values) else start
    return model, counts


def score_texts(docs: DataFrame, model: WordModel, counts: DataFrame, text: str = "text") -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) for each row of docs, from whole texts.

    base_score is the log10 probability by smoothed counts alone, score that of the model. Null texts count as empty,
    with the end as their only token. Rows with equal id and text are scored together and returned as often as they
    occurred.
    """
    whole, rest = model.total + model.distinct + 1, model.rest_total + model.rest_distinct + 1
    names = ["doc_id", "text_hash", "word", "times", "n_tokens", "n_known", "base_score", "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, start = batch.select([0, 1]), 0
            for part in chunks(batch.column(2)):
                found = tokens(part)
                places = model.places(found.distinct)
                common, classes = places >= 0, model.classes(places)
                n = model.counts[np.maximum(places, 0)] if len(model.counts) else np.zeros(len(places))
                base = np.where(common, np.log10((n + 1) / whole), 0)
                inside = np.where(common & (classes == 0), np.log10((n + 1) / rest), 0)
                before, which = contexts(classes[found.codes], found.bounds, model.network.classes)
                logs = model.network.log_probabilities(before, which, classes[found.codes]) / np.log(10)
                rows = ids.slice(start, len(part))
                start += len(part)
                keys = [f" {h}" for h in rows.column(1).to_pylist()]  # no word begins with a space
                sums = [found.sums(common[found.codes]), found.sums(base[found.codes], float), found.sums(inside[found.codes] + logs, float)]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(keys, pa.string()), pa.array(np.zeros(len(part), int)), pa.array(found.counts), *map(pa.array, sums)], names)
                rare = np.flatnonzero(~common[found.codes])
                pairs, times = np.unique(found.texts[rare] * len(places) + found.codes[rare], return_counts=True)
                owners, zero = rows.take(pa.array(pairs // len(places))), pa.array(np.zeros(len(pairs), int))
                words = found.distinct.take(pa.array(pairs % len(places))).cast(pa.string())
                yield pa.RecordBatch.from_arrays([*owners.columns, words, pa.array(times), zero, zero, zero.cast(pa.float64()), zero.cast(pa.float64())], names)

    rows = docs.select("doc_id", F.xxhash64(F.col(text)).alias("text_hash"), F.col(text).alias("text"))
    parts = rows.mapInArrow(score, "doc_id long, text_hash long, word string, times long, n_tokens long, n_known long, base_score double, score double")
    rare = counts.where(F.col("n") < COMMON_SHARE * model.total)
    seen, times = F.coalesce("n", F.lit(0)), F.col("times")
    parts = parts.join(rare, "word", "left").select(
        "doc_id", "text_hash", "n_tokens", (F.col("n_known") + F.when(F.col("n").isNotNull(), times).otherwise(0)).alias("n_known"),
        (F.col("base_score") + times * F.log10((seen + 1) / F.lit(whole))).alias("base_score"),
        (F.col("score") + times * F.log10((seen + 1) / F.lit(rest))).alias("score"),
    )
    copies = F.count_if(F.col("n_tokens") > 0)
    whole_texts = parts.groupBy("doc_id", "text_hash").agg(copies.alias("copies"), *(F.sum(c).alias(c) for c in names[4:]))
    each = whole_texts.select("doc_id", "copies", *((F.col(c) / F.col("copies")).cast("long" if c.startswith("n_") else "double").alias(c) for c in names[4:]))
    return each.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).drop("copy", "copies")
