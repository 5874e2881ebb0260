"""Language identification with a Bloom filter that holds all languages at once.

The filter is bit-sliced: each slot holds one bit for each language.  An n-gram
is looked up by combining its slots with AND, which gives the set of all
languages that contain it in one step.  The n-grams of a text are counted for
each language; what the filter is expected to report by mistake is taken off
each count, and the language with the most n-grams left is chosen.

N-grams are four bytes of UTF-8 text in which all ASCII characters but letters
are read as spaces and A to Z as a to z, so they need no alphabet.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.steps import arrow_tasks, stored
from ledgerlake.llm.words import GROUP_BYTES, mix, text_groups

WIDTH = 4
HASHES = 3
# An n-gram belongs to a language if it makes up at least this share of the
# language's n-grams.  So a language has 100,000 n-grams at most, however large
# the corpus, and the filter's size has a bound.
LEAST_SHARE = 1e-5
# ... and if no other language uses it this many times as often.
MARGIN = 2.0
# Slots for each n-gram: about 3% of lookups are wrong for a language that holds all n-grams.
SLOTS_PER_GRAM = 8
UNKNOWN = "und"

_LETTERS = np.full(256, ord(" "), dtype=np.uint8)
_LETTERS[128:] = np.arange(128, 256)
_LETTERS[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTERS[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_BLANK = np.uint32(0x20202020)


def text_grams(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, n-grams, beginnings)`` for groups of texts; a long text comes in several groups.

    Each text counts with a space before and two after it, so that the
    shortest word has an n-gram.  N-grams of spaces alone are left out.
    """
    blank = pa.scalar("", pa.large_string())
    padded = pc.binary_join_element_wise(blank, column.cast(pa.large_string()).fill_null(""), blank, blank,
                                         pa.scalar(" ", pa.large_string()))
    for row, offsets, raw in text_groups(padded):
        for begin in range(0, len(raw), GROUP_BYTES):            # only a single text is longer than a group
            byte = _LETTERS[raw[begin:begin + GROUP_BYTES + WIDTH - 1]].astype(np.uint32)
            many = max(len(byte) - WIDTH + 1, 0)
            grams = np.zeros(many, np.uint32)
            for step in range(WIDTH):
                grams = (grams << np.uint32(8)) | byte[step:step + many]
            keep = grams != _BLANK
            for step in range(1, WIDTH):                         # not across the border of two texts
                borders = offsets[1:-1] - step
                keep[borders[(borders >= 0) & (borders < many)]] = False
            before = np.concatenate([[0], np.cumsum(keep)])
            yield row, grams[keep], before[np.minimum(offsets, many)]


@dataclass
class LanguageFilter:
    """``slots`` has a bit for each language, in words of 64; ``languages`` names them, most text first."""

    languages: list[str]
    slots: np.ndarray

    @classmethod
    def of(cls, languages: list[str], grams: np.ndarray, owners: np.ndarray) -> LanguageFilter:
        """Build the filter from n-grams and the number of the language that each belongs to."""
        size = 1 << max(int(np.ceil(np.log2(max(len(np.unique(grams)) * SLOTS_PER_GRAM, 2)))), 10)
        slots = np.zeros((size, max(-(-len(languages) // 64), 1)), dtype=np.uint64)
        for place in _places(grams, size):
            np.bitwise_or.at(slots, (place, owners // 64), np.uint64(1) << (owners % 64).astype(np.uint64))
        return cls(languages, slots)

    def counts(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of n-grams of each text, and how many of them each language contains beyond chance."""
        total = np.zeros(len(column))
        hits = np.zeros((len(column), len(self.languages)))
        for row, grams, begin in text_grams(column):
            number = np.diff(begin)
            texts = slice(row, row + len(number))
            total[texts] += number
            first, *others = _places(grams, len(self.slots))
            found = self.slots[first]
            for place in others:
                found &= self.slots[place]
            for language in range(len(self.languages)):
                bit = (found[:, language // 64] >> np.uint64(language % 64)) & np.uint64(1)
                hits[texts, language] += np.diff(np.concatenate([[0], np.cumsum(bit, dtype=np.int64)])[begin])
        filled = [np.mean((self.slots[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)) for i in range(len(self.languages))]
        wrong = np.minimum(np.array(filled) ** HASHES, 0.999)
        return total, np.maximum((hits - total[:, None] * wrong) / (1 - wrong), 0)

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of each text's language, and its share of what all languages contain of the text."""
        _, hits = self.counts(column)
        best = hits.argmax(axis=1)                   # the language with most text wins a tie
        return best, hits.max(axis=1) / np.maximum(hits.sum(axis=1), 1e-9)


def _places(grams: np.ndarray, size: int) -> list[np.ndarray]:
    """The slots of each n-gram."""
    hashes = mix(grams.astype(np.uint64) + np.uint64(1))
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    return [((hashes + np.uint64(i) * step) & np.uint64(size - 1)).astype(np.int64) for i in range(HASHES)]


def _count_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(lang, gram, n)`` for the texts of each batch."""
    for batch in batches:
        names = batch.column(0).dictionary_encode()
        number = names.indices.to_numpy()
        for row, grams, begin in text_grams(batch.column(1)):
            owner = np.repeat(number[row:row + len(begin) - 1].astype(np.uint64), np.diff(begin))
            found, counts = np.unique((owner << np.uint64(32)) | grams, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [names.dictionary.take(pa.array((found >> np.uint64(32)).astype(np.int64))),
                 pa.array((found & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(counts)], ["lang", "gram", "n"])


def fit_languages(spark: SparkSession, documents: DataFrame) -> LanguageFilter:
    """Learn the n-grams of each language from all ``documents`` whose ``lang`` is not null.

    Texts may be null or empty.  Without any text the filter knows no language.
    """
    known = documents.where("lang is not null and text is not null").select(F.col("lang").cast("string"), "text")
    counts = stored(spark, arrow_tasks(known, _count_task, "lang string, gram long, n long")
                    .groupBy("lang", "gram").agg(F.sum("n").alias("n")), "grams")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    languages = [row.lang for row in totals.orderBy(F.desc("total"), "lang").collect()]
    shares = counts.join(F.broadcast(totals), "lang").withColumn("share", F.col("n") / F.col("total"))
    usual = shares.where(F.col("share") >= LEAST_SHARE)
    most = usual.groupBy("gram").agg(F.max("share").alias("most"))
    owners = usual.join(most, "gram").where(F.col("share") * MARGIN >= F.col("most")).select("lang", "gram").toArrow()
    place = {name: i for i, name in enumerate(languages)}
    return LanguageFilter.of(languages, owners["gram"].to_numpy().astype(np.uint32),
                             np.array([place[name] for name in owners["lang"].to_pylist()], dtype=np.int64))


def identify_languages(documents: DataFrame, model: LanguageFilter) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``documents (doc_id, text)``.

    The prediction is ``und`` with score 0 if a text is null or has no letter.
    A text with letters but no known n-gram gets the language with most text,
    with score 0.
    """
    names = pa.array([*model.languages, UNKNOWN])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            written = batch.column(2).to_numpy(zero_copy_only=False) & bool(model.languages)
            best, score = (model.predict(batch.column(1)) if model.languages
                           else (np.zeros(len(written), np.int64), np.zeros(len(written))))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), names.take(pa.array(np.where(written, best, len(names) - 1))),
                 pa.array(np.where(written, np.minimum(score, 1.0), 0.0))], ["doc_id", "lang_pred", "score"])

    rows = documents.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("written"))
    return arrow_tasks(rows, task, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
