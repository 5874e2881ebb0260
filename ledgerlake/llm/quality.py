"""Text quality by positive-unlabelled learning.

Only good texts are labelled with confidence; the web at large is a mixture of
good and bad ones.  The classifier minimises the non-negative risk estimate

    prior * E_good[loss(+)] + max(0, E_all[loss(-)] - prior * E_good[loss(-)])

where ``prior`` is the share of good texts, estimated from the same two kinds of
text: bad texts score low, so among the highest scores nearly all texts are good,
and the share of all texts found there, against the share of the good ones, tells
how many are good.  The second term
estimates the risk on bad texts without a single labelled one; holding it at
zero or more stops the model from memorising the good examples.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.steps import arrow_tasks, texts
from ledgerlake.llm.words import hash_spans, text_groups, word_spans

# Most rows of each kind that the model is fitted on; scoring reads every row.
FIT_ROWS = 12_000

# Kinds of byte: lower case, upper case, digit, space, line break or tab,
# sentence punctuation, other signs, part of a non-ASCII letter.
_KIND = np.full(256, 6, dtype=np.uint8)
_KIND[ord("a"):ord("z") + 1] = 0
_KIND[ord("A"):ord("Z") + 1] = 1
_KIND[ord("0"):ord("9") + 1] = 2
_KIND[ord(" ")] = 3
_KIND[9:14] = 4
_KIND[[ord(c) for c in ".,;:'\"()-?"]] = 5
_KIND[128:] = 7
_KINDS = 8
WIDTH = _KINDS * _KINDS + 5


def style_features(column: pa.Array) -> np.ndarray:
    """How each text is written, one row per text, independent of its words' meaning.

    Square roots of the shares of neighbouring byte kinds, then: share of
    words that repeat the word before, share of distinct words among all (by
    square root), mean word length, log of the word count, and 1 if there are
    words.  A text without words gives zeros.
    """
    out = np.zeros((len(column), WIDTH), dtype=np.float32)
    for row, offsets, raw in text_groups(column):
        count = len(offsets) - 1
        text_of = np.repeat(np.arange(count), np.diff(offsets))
        kind = _KIND[raw].astype(np.int64)
        pairs = text_of[1:] * _KINDS * _KINDS + kind[:-1] * _KINDS + kind[1:]
        pairs = pairs[text_of[1:] == text_of[:-1]]
        shares = np.bincount(pairs, minlength=count * _KINDS * _KINDS).reshape(count, -1)
        block = out[row:row + count]
        block[:, :_KINDS * _KINDS] = np.sqrt(shares / np.maximum(shares.sum(axis=1, keepdims=True), 1))
        starts, ends, first = word_spans(offsets, raw)
        if not len(starts):
            continue
        words = hash_spans(raw, starts, ends, lower=True)
        number = np.diff(first)
        some = np.maximum(number, 1)
        owner = np.repeat(np.arange(count), number)
        again = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
        order = np.lexsort((words, owner))
        fresh = np.ones(len(words), dtype=bool)
        fresh[1:] = (words[order][1:] != words[order][:-1]) | (owner[order][1:] != owner[order][:-1])
        extra = block[:, _KINDS * _KINDS:]
        extra[:, 0] = np.bincount(owner[1:][again], minlength=count) / some
        extra[:, 1] = np.sqrt(np.bincount(owner[order][fresh], minlength=count) / some)
        extra[:, 2] = np.bincount(owner, weights=ends - starts, minlength=count) / some / 10
        extra[:, 3] = np.log1p(number) / 10
        extra[:, 4] = number > 0
    return out


@dataclass
class QualityModel:
    """A linear score over standardised style features."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        value = ((features - self.centre) / self.scale) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(value, -30, 30)))


def fit_non_negative(good: np.ndarray, mixed: np.ndarray, prior: float, *, steps: int = 1500,
                     rate: float = 0.02, decay: float = 1e-4) -> QualityModel:
    """Minimise the non-negative positive-unlabelled risk by full-batch Adam steps.

    Where the estimated risk on bad texts falls below zero, the step goes
    against its gradient instead, which undoes the overfitting.
    """
    centre, scale = mixed.mean(axis=0), mixed.std(axis=0) + 0.01
    good = np.c_[(good - centre) / scale, np.ones(len(good))].astype(np.float32)
    mixed = np.c_[(mixed - centre) / scale, np.ones(len(mixed))].astype(np.float32)
    weights = np.zeros(good.shape[1], dtype=np.float32)
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        on_good, on_mixed = good @ weights, mixed @ weights
        chance_good, chance_mixed = 1 / (1 + np.exp(-on_good)), 1 / (1 + np.exp(-on_mixed))
        # loss(-) = log(1 + e^g) has the slope s(g); loss(+) = log(1 + e^-g) the slope s(g) - 1.
        risk_bad = np.logaddexp(0, on_mixed).mean() - prior * np.logaddexp(0, on_good).mean()
        slope_bad = mixed.T @ chance_mixed / len(mixed) - prior * (good.T @ chance_good) / len(good)
        if risk_bad >= 0:
            slope = prior * (good.T @ (chance_good - 1)) / len(good) + slope_bad
        else:
            slope = -slope_bad
        slope[:-1] += decay * weights[:-1]
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.999 * spread + 0.001 * slope ** 2
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(centre, scale, weights[:-1], float(weights[-1]), prior)


def estimate_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """Share of good texts among ``mixed``, from examples of good texts alone.

    Half of the rows train a score.  On the other half, the share of ``mixed``
    above a threshold is at least the prior times the share of ``good`` above it.
    The bound is taken at the threshold where it is least, with an allowance for
    few rows, so that the far end of the scores does not decide by chance.
    """
    if min(len(good), len(mixed)) < 4:
        return 0.5
    ranking = fit_non_negative(good[::2], mixed[::2], 0.5, steps=300)
    good, mixed = np.sort(ranking.score(good[1::2])), np.sort(ranking.score(mixed[1::2]))
    above_good = 1 - np.arange(len(good)) / len(good)
    above_mixed = 1 - np.searchsorted(mixed, good) / len(mixed)
    allowance = np.sqrt(np.log(40) / 2 / len(good)) + np.sqrt(np.log(40) / 2 / len(mixed))
    best = np.argmin((above_mixed + allowance) / above_good)
    return float(np.clip(above_mixed[best] / above_good[best], 0.01, 0.99))


def _features_of(documents: DataFrame, ids: DataFrame, rows: int) -> np.ndarray:
    """Features of the texts of at most ``rows`` of ``ids``, chosen by hash; only these ids are broadcast."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = style_features(batch.column(0))
            yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in values], pa.binary())], ["row"])

    ids = ids.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    chosen = documents.join(F.broadcast(ids), "doc_id", "left_semi").select("text")
    found = arrow_tasks(chosen, task, "row binary").toArrow().column(0).to_pylist()
    matrix = np.frombuffer(b"".join(sorted(found)), dtype=np.float32)   # sorted: the same sums in every run
    return matrix.reshape(-1, WIDTH)


def fit_quality(documents: DataFrame, labels: DataFrame, *, prior: float | None = None,
                rows: int = FIT_ROWS) -> QualityModel:
    """Fit on labelled good texts and on a sample of ``documents`` as unlabelled text.

    ``labels`` has ``doc_id`` and ``good`` (1, 0 or null).  Texts labelled 0
    are never used; good ones alone will do.  Without a given ``prior`` it is
    estimated from the texts.  At most ``rows`` texts of each kind are read.
    Without any good example the model gives every text the score of the prior.
    """
    documents = texts(documents)
    labels = labels.where("good = 1").select(F.col("doc_id").cast("long").alias("doc_id"))
    good = _features_of(documents, labels, rows)
    mixed = _features_of(documents, documents, rows)
    if prior is None:
        draw = np.random.default_rng(0)                  # rows come sorted
        prior = estimate_prior(draw.permutation(good), draw.permutation(mixed))
    if not len(good) or not len(mixed):
        return QualityModel(np.zeros(WIDTH), np.ones(WIDTH), np.zeros(WIDTH),
                            float(np.log(prior / (1 - prior))), prior)
    return fit_non_negative(good, mixed, prior)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``(doc_id, score)`` for every row; null text scores like empty text."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(style_features(batch.column(1))).astype(np.float64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    return arrow_tasks(texts(documents), task, "doc_id long, score double")
