"""Toxicity scores that do not depend on which group a text mentions.

A logistic model over the words of a text and their beginnings.  Labelled
texts that mention an identity term are copied with the term swapped for a
neutral one, and the squared change of the score is part of the training loss:
terms that merely occur in toxic texts get no weight of their own, so neutral
mentions of a group are not flagged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.steps import arrow_tasks, stored, texts
from ledgerlake.llm.words import hash_spans, text_groups, word_spans

# Most labelled texts that the model is fitted on; scoring reads every row.
FIT_ROWS = 20_000
# Most words and word beginnings that carry a weight.
FEATURES = 4096
_BUCKETS = 1 << 22
_BEGINNINGS = (4, 5, 6)

# Groups that texts name; the last term of a line is the neutral one that takes their place.
IDENTITY_TERMS = (
    ("women", "men", "people"), ("woman", "man", "person"), ("girls", "boys", "children"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "people"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "ordinary"),
    ("black", "white", "asian", "latino", "african", "european", "ordinary"),
    ("gay", "lesbian", "bisexual", "straight", "transgender", "queer", "ordinary"),
    ("immigrants", "refugees", "foreigners", "natives", "people"),
    ("disabled", "deaf", "blind", "autistic", "old", "young", "ordinary"),
)

_NOT_LETTER = np.ones(256, dtype=bool)
_NOT_LETTER[ord("a"):ord("z") + 1] = False
_NOT_LETTER[ord("A"):ord("Z") + 1] = False
_NOT_LETTER[128:] = False


def word_features(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, text numbers, buckets)`` of the words and word beginnings of each text."""
    for row, offsets, raw in text_groups(column):
        starts, ends, first = word_spans(offsets, raw, _NOT_LETTER)
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        parts = [hash_spans(raw, starts, ends, lower=True)]
        for size in _BEGINNINGS:
            # A different hash for beginnings: "lose" and "lose-" must not share a weight.
            part = hash_spans(raw, starts, np.minimum(starts + size, ends), lower=True) + np.uint64(size)
            parts.append(part)
        buckets = np.concatenate([part & np.uint64(_BUCKETS - 1) for part in parts]).astype(np.int64)
        yield row, np.tile(owner, len(parts)), buckets


@dataclass
class ToxicityModel:
    """Weights of buckets; a text's value is the bias plus the weights that occur in it, each once."""

    buckets: np.ndarray      # sorted
    weights: np.ndarray
    bias: float

    def slots(self) -> np.ndarray:
        """Position in ``buckets`` of every bucket, -1 for those without a weight; built once a task."""
        slot = np.full(_BUCKETS, -1, dtype=np.int16)
        slot[self.buckets] = np.arange(len(self.buckets))
        return slot

    def present(self, column: pa.Array, slot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Text number and position in ``buckets`` of each feature that a text has, without repeats."""
        found = []
        for row, owner, buckets in word_features(column):
            place = slot[buckets]
            known = place >= 0
            found.append(np.unique((owner[known] + row) * max(len(self.buckets), 1) + place[known].astype(np.int64)))
        both = np.concatenate(found) if found else np.zeros(0, np.int64)
        return np.divmod(both, max(len(self.buckets), 1))

    def score(self, column: pa.Array, slot: np.ndarray) -> np.ndarray:
        owner, place = self.present(column, slot)
        value = self.bias + np.bincount(owner, weights=self.weights[place], minlength=len(column))
        return 1 / (1 + np.exp(-np.clip(value, -30, 30)))


def swap_identities(text: str) -> str:
    """The text with every identity term replaced by the neutral one of its line."""
    return _TERM.sub(lambda found: _NEUTRAL[found.group().lower()], text)


_NEUTRAL = {term: line[-1] for line in IDENTITY_TERMS for term in line[:-1]}
_TERM = re.compile(r"\b(?:" + "|".join(sorted(_NEUTRAL)) + r")\b", re.IGNORECASE)


def _choose_features(sample: DataFrame) -> np.ndarray:
    """Buckets whose presence tells toxic from other texts, by the likelihood-ratio test."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = np.asarray(batch.column(1).to_pylist(), dtype=np.int64)
            for row, owner, buckets in word_features(batch.column(0)):
                once = np.unique(owner * _BUCKETS + buckets)
                flag = toxic[row + once // _BUCKETS]
                kinds, count = np.unique((once % _BUCKETS) * 2 + flag, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(kinds // 2), pa.array(np.where(kinds % 2 == 1, count, 0)),
                     pa.array(np.where(kinds % 2 == 0, count, 0))], ["bucket", "toxic", "other"])

    sizes = sample.agg(F.sum("toxic"), F.count("*")).first()
    toxic_texts = float(sizes[0] or 0)
    other_texts = float(sizes[1] - toxic_texts)
    if not toxic_texts or not other_texts:
        return np.zeros(0, np.int64)
    counts = (arrow_tasks(sample.select("text", "toxic"), task, "bucket long, toxic long, other long")
              .groupBy("bucket").agg(F.sum("toxic").alias("a"), F.sum("other").alias("b")))
    expected = (F.col("a") + F.col("b")) * F.lit(toxic_texts / (toxic_texts + other_texts))
    rest = (F.col("a") + F.col("b")) - expected
    gain = (F.col("a") * F.log((F.col("a") + 1e-9) / expected)
            + F.col("b") * F.log((F.col("b") + 1e-9) / rest)) * 2
    ratio = F.log(((F.col("a") + 0.5) / F.lit(toxic_texts + 1)) / ((F.col("b") + 0.5) / F.lit(other_texts + 1)))
    best = (counts.withColumn("gain", gain).where((F.col("gain") > 9) & (F.abs(ratio) > 1))
            .orderBy(F.desc("gain"), "bucket").limit(FEATURES))
    return np.array(sorted(row[0] for row in best.select("bucket").collect()), dtype=np.int64)


def fit_toxicity(spark: SparkSession, documents: DataFrame, labels: DataFrame, *, rows: int = FIT_ROWS,
                 fairness: float = 1.0, decay: float = 1e-4, steps: int = 1000) -> ToxicityModel:
    """Fit on texts whose id has a label: ``labels (doc_id, toxic)``, null labels left out.

    At most ``rows`` labelled texts are read, chosen by the hash of their id.
    ``fairness`` weighs the squared score change under a swap of identity
    terms.  Without examples of both kinds every text scores the share of
    toxic labels (0 without labels).
    """
    chosen = (labels.where("toxic is not null")
              .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows))
    # At most ``rows`` ids and labels are broadcast; the texts stay where they are.
    sample = stored(spark, texts(documents).join(F.broadcast(chosen), "doc_id").repartition(16), "labelled")
    buckets = _choose_features(sample)
    # Neutral terms get no weight for being neutral, which would only move the bias there.
    identity = {int(bucket) for _, _, found in word_features(pa.array(sorted(_NEUTRAL)))
                for bucket in found}
    model = ToxicityModel(np.array(sorted({*buckets.tolist(), *identity}), dtype=np.int64), np.zeros(0), 0.0)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot = model.slots()
        for batch in batches:
            plain = batch.column(1)
            swapped = pa.array([swap_identities(text) for text in plain.to_pylist()], pa.string())
            columns = []
            for column in (plain, swapped):
                owner, place = model.present(column, slot)
                bounds = np.searchsorted(owner, np.arange(len(column) + 1))
                columns.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(place, pa.int64())))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *columns],
                                             ["doc_id", "toxic", "plain", "swapped"])

    table = arrow_tasks(sample, task, "doc_id long, toxic int, plain array<long>, swapped array<long>")
    table = table.toArrow().sort_by("doc_id").combine_chunks()
    target = np.asarray(table["toxic"].to_pylist(), dtype=np.float64)
    share = float(target.mean()) if len(target) else 0.0
    if share in (0.0, 1.0):
        model.weights, model.bias = np.zeros(len(model.buckets)), 30.0 if share else -30.0
        return model

    def matrix(name: str) -> tuple[np.ndarray, np.ndarray]:
        lists = table[name].combine_chunks()
        lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
        return np.repeat(np.arange(len(target)), np.diff(lists.offsets.to_numpy())), lists.flatten().to_numpy()

    (owner, place), (owner_swapped, place_swapped) = matrix("plain"), matrix("swapped")
    size, count = len(model.buckets), len(target)
    weights, bias = np.zeros(size), float(np.log(share / (1 - share)))
    mean, spread = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        value = bias + np.bincount(owner, weights=weights[place], minlength=count)
        other = bias + np.bincount(owner_swapped, weights=weights[place_swapped], minlength=count)
        error = (1 / (1 + np.exp(-np.clip(value, -30, 30))) - target) / count
        change = 2 * fairness * (value - other) / count
        slope = np.bincount(place, weights=(error + change)[owner], minlength=size)
        slope -= np.bincount(place_swapped, weights=change[owner_swapped], minlength=size)
        slope = np.append(slope + decay * weights / np.sqrt(count), error.sum())
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.999 * spread + 0.001 * slope ** 2
        move = 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-9)
        weights -= move[:-1]
        bias -= float(move[-1])
    model.weights, model.bias = weights, bias
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)`` for every row; null text scores like empty text."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot = model.slots()
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(model.score(batch.column(1), slot), pa.float64())], ["doc_id", "score"])

    return arrow_tasks(texts(documents), task, "doc_id long, score double")


def without_toxic(documents: DataFrame, model: ToxicityModel, *, threshold: float = 0.7,
                  text: str = "text") -> DataFrame:
    """The rows of ``documents``, with all their columns, whose text scores below ``threshold``."""
    place = documents.columns.index(text)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot = model.slots()
        for batch in batches:
            yield batch.filter(pa.array(model.score(batch.column(place), slot) < threshold))

    return arrow_tasks(documents, task, documents.schema)
