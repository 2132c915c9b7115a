"""Toxicity by the nearest labelled examples under exact TF-IDF cosine.

Every word of the labelled examples is a term. Words whose share differs clearly between toxic and other examples weigh
more, and beginnings of words for which that holds are terms too. Document frequencies come from the whole corpus. The
nearest examples vote by their cosine, and a logistic curve fitted on votes among the examples themselves turns the vote
into a probability. The examples that voted most are returned as evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.cosine_search import CosineIndex, unit_rows
from vigil.llm.frames import labelled_sample
from vigil.llm.words import Words, chunks, split_words

#: Most labelled examples.
EXAMPLE_ROWS = 20_000
#: A term is telling if its shares in toxic and other texts are so many standard errors apart, one is so many times the
#: other, and it has so many examples.
CLEARLY, TIMES, FEWEST = 5.0, 3.0, 4
#: Lengths of word beginnings that are terms beside the whole word.
BEGINNINGS = (3, 4, 5, 6, 7, 8)
NEIGHBOURS = 15
#: A vote falls with this power of its cosine's ratio to the highest, so that many distant examples don't outvote a copy.
NEARNESS = 3
#: Examples whose votes the curve from votes to probabilities is fitted on.
CURVE_ROWS = 2000
#: A beginning is written with a star after it, which tells it from a whole word.
_NOTHING, _MORE = pa.scalar("", pa.large_string()), pa.scalar("*", pa.large_string())
_MARKS = ".,;:!?\"'()[]{}*%$#&|<>-_"


def _word_terms(distinct: pa.Array, terms: pa.Array | None = None) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Pairs (word, term) for the distinct words of a chunk, as places in `distinct` and in the returned terms."""
    bare = pc.utf8_lower(pc.utf8_trim(distinct, characters=_MARKS))
    length, words, found = pc.utf8_length(bare).to_numpy(zero_copy_only=False), [], []
    for size in (*BEGINNINGS, 0):
        some = np.flatnonzero(length > size if size else length > 0)
        part = bare.take(pa.array(some))
        start = pc.binary_join_element_wise(pc.utf8_slice_codeunits(part, 0, size), _NOTHING, _MORE) if size else part
        words.append(some)
        found.append(start)
    word, start = np.concatenate(words), pa.concat_arrays(found)
    if terms is not None:
        at = pc.fill_null(pc.index_in(start, value_set=terms), -1).to_numpy()
        return word[at >= 0], at[at >= 0], terms
    coded = start.dictionary_encode()
    return word, coded.indices.to_numpy(), coded.dictionary


def _text_terms(words: Words, terms: pa.Array | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Each text's distinct terms with how often they occur: text, term, times."""
    word, term, terms = _word_terms(words.distinct, terms)
    order = np.argsort(word, kind="stable")
    word, term = word[order], term[order]
    per_word = np.bincount(word, minlength=len(words.distinct))
    first, n = (np.cumsum(per_word) - per_word)[words.codes], per_word[words.codes]
    ends = np.cumsum(n)
    at = np.repeat(first - ends + n, n) + np.arange(ends[-1] if len(ends) else 0)
    pairs, times = np.unique(np.repeat(words.texts, n) * max(len(terms), 1) + term[at], return_counts=True)
    return pairs // max(len(terms), 1), pairs % max(len(terms), 1), times, terms


def weigh_terms(examples: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """All words of the examples (text, target) and the telling beginnings, each with its weight.

    A telling term weighs as many times more as its shares are standard errors apart.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, target = 0, batch.column(1).to_numpy()
            for part in chunks(batch.column(0)):
                text, term, _, terms = _text_terms(split_words(part))
                toxic = np.bincount(term, target[start + text], len(terms)).astype(np.int64)
                start += len(part)
                yield pa.RecordBatch.from_arrays([terms.cast(pa.string()), pa.array(toxic), pa.array(np.bincount(term, minlength=len(terms)))], ["term", "toxic", "n"])

    toxic_rows, rows = examples.agg(F.coalesce(F.sum("target"), F.lit(0.0)), F.count("*")).first()
    if not 0 < toxic_rows < rows:
        return pa.array([], pa.large_string()), np.zeros(0)
    counted = examples.select("text", "target").mapInArrow(count, "term string, toxic long, n long")
    counted = counted.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    share, other = F.col("toxic") / toxic_rows, (F.col("n") - F.col("toxic")) / (rows - toxic_rows)
    pooled = (F.col("n") + 1) / (rows + 2)
    apart = F.abs(share - other) / F.sqrt(pooled * (1 - pooled) * (1 / toxic_rows + 1 / (rows - toxic_rows)))
    telling = (F.col("n") >= FEWEST) & (apart >= CLEARLY) & (F.greatest(share, other) >= TIMES * F.least(share, other))
    weighed = counted.select("term", F.when(telling, apart).otherwise(1.0).alias("weight"), telling.alias("telling"))
    table = weighed.where(F.col("telling") | ~F.endswith("term", F.lit("*"))).select("term", "weight").toArrow().sort_by("term").combine_chunks()
    return pa.concat_arrays(table["term"].cast(pa.large_string()).chunks or [pa.array([], pa.large_string())]), table["weight"].to_numpy()


@dataclass
class LabelledExamples:
    """An index over the examples, their ids and labels, and the curve from votes to probabilities."""

    terms: pa.Array
    weights: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    index: CosineIndex
    no_evidence: float
    curve: tuple[float, float] = (0.0, 1.0)

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Unit TF-IDF vectors of texts: bounds of each text, term, weight."""
        text, term, times, _ = _text_terms(split_words(texts), self.terms)
        return np.searchsorted(text, np.arange(len(texts) + 1)), term, unit_rows(text, (1 + np.log(times)) * self.weights[term], len(texts))

    def votes(self, bounds: np.ndarray, terms: np.ndarray, weights: np.ndarray, without: np.ndarray | None = None) -> Iterator[tuple[float, np.ndarray]]:
        """Each text's vote and the examples that gave it, nearest first."""
        for rows, cosines in self.index.nearest(bounds, terms, weights, NEIGHBOURS, without):
            votes = cosines * (cosines / cosines[0]) ** NEARNESS if len(rows) else cosines
            yield float((votes @ self.toxic[rows] + self.no_evidence / 4) / (votes.sum() + 0.25)), rows

    def probability(self, vote: float) -> float:
        vote = min(max(vote, 1e-3), 1 - 1e-3)
        return float(1 / (1 + np.exp(-self.curve[0] - self.curve[1] * np.log(vote / (1 - vote)))))


def _curve(votes: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a lightly held logistic regression on the votes' log-odds."""
    x, w = np.column_stack([np.ones(len(votes)), np.log(votes / (1 - votes))]), np.array([0.0, 1.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ w))
        w = w + np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + np.eye(2), x.T @ (toxic - p) - (w - [0, 1]))
    return float(w[0]), float(w[1])


def _document_frequencies(docs: DataFrame, terms: pa.Array) -> tuple[np.ndarray, int]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(terms) + 1, np.int64)
        for batch in batches:
            for part in chunks(batch.column(0)):
                n[:-1] += np.bincount(_text_terms(split_words(part), terms)[1], minlength=len(terms))
                n[-1] += len(part)
        seen = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(n[seen])], ["term", "n"])

    table = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    n = np.zeros(len(terms) + 1, np.int64)
    n[table["term"].to_numpy()] = table["n"].to_numpy()
    return n[:-1], int(n[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = EXAMPLE_ROWS) -> LabelledExamples:
    """Learn from at most `rows` rows of labels (doc_id, toxic: 0 or 1), with document frequencies over all of docs.

    Only the examples' short vectors come to the driver, never their texts.
    """
    examples = labelled_sample(docs, labels, "toxic", rows)
    terms, telling = weigh_terms(examples)
    n, total = _document_frequencies(docs, terms)
    term_weights = telling * (np.log((total + 1) / (n + 1)) + 1)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for part in chunks(batch.column(2)):
                text, term, times, _ = _text_terms(split_words(part), terms)
                bounds = np.searchsorted(text, np.arange(len(part) + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(bounds), pa.array(v.astype(np.int32))) for v in (term, times)]
                yield pa.RecordBatch.from_arrays([*batch.select([0, 1]).slice(start, len(part)).columns, *lists], ["doc_id", "target", "terms", "times"])
                start += len(part)

    found = examples.select("doc_id", "target", "text").mapInArrow(read, "doc_id long, target double, terms array<int>, times array<int>").toArrow()
    ids, toxic = found["doc_id"].to_numpy(), found["target"].to_numpy()
    order = np.lexsort((toxic, ids))
    place = np.argsort(order).astype(np.int32)
    lengths = pc.list_value_length(found["terms"]).to_numpy().astype(int)
    flat = lambda name: np.concatenate([np.zeros(0, np.int32), *(pc.list_flatten(part).to_numpy() for part in found[name].chunks)])
    term, weights, row = flat("terms"), np.log(flat("times"), dtype=np.float32), np.repeat(place, lengths)
    del found
    ids, toxic, lengths = ids[order], toxic[order], lengths[order]
    weights += 1
    weights *= term_weights.astype(np.float32)[term]
    index = CosineIndex(row, term, weights, len(ids), len(terms))
    model = LabelledExamples(terms, term_weights, ids, toxic, index, (toxic.sum() + 0.5) / (len(toxic) + 1))
    if len(terms):
        some = np.sort(np.random.default_rng(7).permutation(np.flatnonzero(lengths))[:CURVE_ROWS])
        inside = np.flatnonzero(np.isin(row, some))
        inside = inside[np.argsort(row[inside], kind="stable")]
        bounds = np.concatenate(([0], np.cumsum(lengths[some])))
        votes = [vote for vote, _ in model.votes(bounds, term[inside], unit_rows(row[inside], weights[inside], len(ids)), some)]
        model.curve = _curve(np.clip(votes, 1e-3, 1 - 1e-3), toxic[some])
    return model


def toxicity(text: Column, model: LabelledExamples, evidence: int = 3) -> Column:
    """A struct of `score`, the probability that the whole text is toxic, and `evidence`, ids of its nearest examples.

    Texts without any word of the examples, null and empty ones among them, get the share of toxic examples.
    """

    @F.arrow_udf("struct<score:double, evidence:array<bigint>>")
    def score(texts: pa.Array) -> pa.Array:
        scores, near = [], []
        for part in chunks(texts):
            for vote, rows in model.votes(*model.vectors(part)):
                scores.append(model.probability(vote) if len(rows) else model.no_evidence)
                near.append(model.ids[rows[:evidence]].tolist())
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(near, pa.list_(pa.int64()))], ["score", "evidence"])

    return score.asNondeterministic()(text)
