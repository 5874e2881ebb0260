"""Removal of passages that documents share, by hashing their sentences, lines and word windows.

A text is cut at line breaks and sentence ends.  Each unit is normalised
(lower case, white space ignored) and hashed; all units are grouped by digest
across the corpus and the first occurrence, by document id and position,
stays.  Later occurrences are joined into runs, and runs of enough words are
removed.  Short formulas that many texts contain on their own therefore stay,
while a passage is found wherever it stands within a line.

Passages also begin and end within sentences.  So every window of the fewest
words is compared too, wherever it begins.  Most windows are ruled out first:
equal windows have the same smallest shingle, so only those whose smallest
shingle occurs again are hashed.  Neighbouring windows with one shingle travel
as one row to where all windows around that shingle are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.steps import arrow_tasks, texts
from ledgerlake.llm.words import SPACE, hash_runs, hash_spans, text_groups, word_spans

# Fewest words of a repeated run that is removed.
MIN_WORDS = 25

_SENTENCE_END = np.zeros(256, dtype=bool)
_SENTENCE_END[[ord(c) for c in ".!?"]] = True


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sentences and lines of each text with digest, place, size and offsets in code points."""
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for row, offsets, raw in text_groups(batch.column(1)):
            starts, ends, first = word_spans(offsets, raw)
            if not len(starts):
                continue
            follows = np.append(raw[1:], np.uint8(10))
            cut = (raw == 10) | (_SENTENCE_END[raw] & SPACE[follows])
            part = np.concatenate([[0], np.cumsum(cut)])[starts]     # the last mark of a word is not before its start
            owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
            begins = np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])))
            stops = np.append(begins[1:], len(starts))
            digest = hash_runs(hash_spans(raw, starts, ends, lower=True), begins, stops)
            text_of = owner[begins]
            points = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
            base = points[offsets[:-1]][text_of]
            order = np.lexsort((begins, digest, text_of))
            again = np.zeros(len(begins), dtype=bool)
            again[order[1:]] = ((digest[order][1:] == digest[order][:-1]) & (text_of[order][1:] == text_of[order][:-1]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[row + text_of]), pa.array(digest.view(np.int64)),
                 pa.array((points[starts[begins]] - base).astype(np.int32)),
                 pa.array((points[ends[stops - 1]] - points[starts[begins]]).astype(np.int32)),
                 pa.array((stops - begins).astype(np.int32)), pa.array(again),
                 pa.array((begins - first[text_of]).astype(np.int32))],
                ["doc_id", "digest", "start", "length", "n_words", "again", "word"])


def _smallest_shingles(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word and smallest shingle of each window of ``size`` words, and whether the window holds it twice."""
    width = size // 2 + 1
    begins = np.arange(max(len(words) - width + 1, 0))
    shingles = hash_runs(words, begins, begins + width)
    left = np.repeat(first[1:], np.diff(first)) - np.arange(len(words))          # words to the end of the text
    windows = np.flatnonzero(left >= size)
    if not len(windows):
        return windows, np.zeros(0, np.uint64), np.zeros(0, bool)
    count = len(shingles) - (size - width)
    smallest, twice = shingles[:count].copy(), np.zeros(count, dtype=bool)
    for step in range(1, size - width + 1):
        other = shingles[step:step + count]
        twice = (twice & (other >= smallest)) | (other == smallest)
        np.minimum(smallest, other, out=smallest)
    return windows, smallest[windows], twice[windows]


def _anchors(size: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The smallest shingles of each text, once for each stretch of windows that share one; twice if it holds it twice."""
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, offsets, raw in text_groups(batch.column(1)):
                starts, ends, first = word_spans(offsets, raw)
                windows, smallest, twice = _smallest_shingles(hash_spans(raw, starts, ends, lower=True), first, size)
                if not len(windows):
                    continue
                begins = np.flatnonzero(np.append(True, (smallest[1:] != smallest[:-1]) | (np.diff(windows) > 1)))
                length = np.diff(np.append(begins, len(windows)))
                # One place of a shingle serves few windows; a longer stretch has it in several places.
                often = np.logical_or.reduceat(twice, begins) | (length > size - size // 2)
                text_of = np.searchsorted(first, windows[begins], side="right") - 1
                places = np.repeat(np.arange(len(begins)), 1 + often)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[row + text_of[places]]), pa.array(smallest[begins[places]].view(np.int64))], ["doc_id", "anchor"])

    return task


def _slices(values: np.ndarray, borders: np.ndarray) -> pa.Array:
    """The bytes of ``values`` between neighbouring ``borders``, without a copy."""
    bounds = (borders * values.itemsize).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(borders) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(values)])


STRETCHES = ("anchor long, doc_id long, word int, start int, stop int, digests binary, steps binary, leaps binary")


def _stretches(size: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Neighbouring windows with the same smallest shingle, if that is among the given ones, as one row.

        Of the first window the offsets are given, of the others how far they
        moved: ``steps`` has the last byte of each distance, ``leaps`` the
        rest, which is nearly always 0.
        """
        for batch in batches:
            ids = batch.column(0).to_numpy()
            wanted = np.unique(batch.column(2).flatten().to_numpy()).view(np.uint64)
            for row, offsets, raw in text_groups(batch.column(1)):
                starts, ends, first = word_spans(offsets, raw)
                words = hash_spans(raw, starts, ends, lower=True)
                begins, smallest, _ = _smallest_shingles(words, first, size)
                chosen = np.isin(smallest, wanted)
                begins, smallest = begins[chosen], smallest[chosen]
                if not len(begins):
                    continue
                text_of = np.searchsorted(first, begins, side="right") - 1
                points = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
                edges = np.stack([points[starts[begins]], points[ends[begins + size - 1]]], axis=1) - points[offsets[text_of]][:, None]
                new = np.flatnonzero(np.append(True, (smallest[1:] != smallest[:-1]) | (np.diff(begins) != 1)
                                               | (text_of[1:] != text_of[:-1])))
                moved = np.diff(edges, axis=0, prepend=0)
                moved[new] = 0
                borders = np.append(new, len(begins))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(smallest[new].view(np.int64)), pa.array(ids[row + text_of[new]]),
                     pa.array((begins - first[text_of])[new].astype(np.int32)), pa.array(edges[new, 0].astype(np.int32)),
                     pa.array(edges[new, 1].astype(np.int32)), _slices(hash_runs(words, begins, begins + size), borders).cast(pa.binary()),
                     _slices((moved & 0xFF).astype(np.uint8).ravel(), borders * 2).cast(pa.binary()),
                     _slices((moved >> 8).astype(np.int32).ravel(), borders * 2).cast(pa.binary())],
                    ["anchor", "doc_id", "word", "start", "stop", "digests", "steps", "leaps"])

    return task


def _joined(column: pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind)


def _later_windows(size: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Runs of windows that an earlier document, or the same text before them, holds.

        Rows come sorted by shingle, document and place.  Equal windows have
        the same shingle, so only the different windows around the present one
        are remembered from batch to batch.
        """
        seen = np.zeros((0, 3), np.int64)                      # digest, document, word
        present = None
        for batch in batches:
            if not batch.num_rows:
                continue
            anchor, doc, word = (batch.column(name).to_numpy() for name in ("anchor", "doc_id", "word"))
            digest = _joined(batch.column("digests"), np.int64)
            count = pc.binary_length(batch.column("digests")).to_numpy().astype(np.int64) // 8
            owner = np.repeat(np.arange(len(doc)), count)
            head = np.cumsum(count) - count
            place = word[owner] + np.arange(len(owner)) - head[owner]
            if anchor[0] != present:
                seen = seen[:0]
            known = len(seen)
            table = np.r_[seen, np.c_[digest, doc[owner], place]]
            order = np.lexsort((table[:, 2], table[:, 1], table[:, 0]))
            one = table[order]
            fresh = np.append(True, one[1:, 0] != one[:-1, 0])
            own = fresh | np.append(True, one[1:, 1] != one[:-1, 1])
            first_doc = one[np.flatnonzero(fresh)[np.cumsum(fresh) - 1], 1]
            first_place = one[np.flatnonzero(own)[np.cumsum(own) - 1], 2]
            # A repeat within a text begins after the first occurrence ends.
            late = np.zeros(len(table), dtype=bool)
            late[order] = (one[:, 1] > first_doc) | (one[:, 2] >= first_place + size)
            keep = np.zeros(len(table), np.int64)
            keep[order] = first_doc
            present = anchor[-1]
            still = np.append(np.full(known, anchor[0] == present), anchor[owner] == present)
            begins_own = np.zeros(len(table), dtype=bool)
            begins_own[order] = fresh | (own & (one[:, 1] == doc[-1]))
            seen = table[still & begins_own]
            late, keep = late[known:], keep[known:]
            if not late.any():
                continue
            moved = (_joined(batch.column("steps"), np.uint8).astype(np.int64)
                     + (_joined(batch.column("leaps"), np.int32).astype(np.int64) << 8)).reshape(-1, 2)
            edges = np.cumsum(moved, axis=0)
            edges += (np.c_[batch.column("start").to_numpy(), batch.column("stop").to_numpy()] - edges[head])[owner]
            before = np.append(False, late[:-1] & (owner[1:] == owner[:-1]))
            after = np.append(late[1:] & (owner[1:] == owner[:-1]), False)
            begin, end = np.flatnonzero(late & ~before), np.flatnonzero(late & ~after)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[owner[begin]]), pa.array(place[begin].astype(np.int32)), pa.array((place[end] + size).astype(np.int32)),
                 pa.array(edges[begin, 0].astype(np.int32)), pa.array(edges[end, 1].astype(np.int32)),
                 pa.array(np.minimum.reduceat(np.where(late, keep, np.iinfo(np.int64).max), begin))],
                ["doc_id", "word", "end", "start", "stop", "keep_id"])

    return task


def _later(rows: DataFrame) -> DataFrame:
    """The rows whose digest an earlier document, or their own text before them, holds.

    Rows move once: sorted by document, the first row of a digest names the
    earliest one to all that follow.
    """
    first = F.first("doc_id").over(Window.partitionBy("digest").orderBy("doc_id"))
    return rows.withColumn("first_id", first).where("again or doc_id > first_id")


def _repeated_windows(rows: DataFrame, size: int) -> DataFrame:
    """Runs of windows of ``size`` words that repeat: ``doc_id, word, end, start, stop, keep_id``."""
    anchors = arrow_tasks(rows, _anchors(size), "doc_id long, anchor long")
    # Rows move once: sorted by shingle, one that occurs again has a neighbour.
    same = Window.partitionBy("anchor").orderBy("doc_id")
    common = (anchors.withColumn("before", F.lag("doc_id").over(same)).withColumn("after", F.lead("doc_id").over(same))
              .where("before is not null or after is not null"))
    wanted = common.groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    stretches = arrow_tasks(rows.join(wanted, "doc_id").select("doc_id", "text", "anchors"), _stretches(size), STRETCHES)
    sorted_rows = stretches.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "word")
    return arrow_tasks(sorted_rows, _later_windows(size), "doc_id long, word int, end int, start int, stop int, keep_id long")


def repeated_passages(spark: SparkSession, documents: DataFrame, *, key: str = "doc_id", text: str = "text",
                      min_words: int = MIN_WORDS) -> DataFrame:
    """Passages to remove: ``doc_id, start, stop, n_words, keep_id``.

    These are runs of whole repeated sentences or lines with ``min_words``
    words or more, and all other runs of so many words that repeat.
    ``start`` and ``stop`` are offsets in code points of the original text;
    ``keep_id`` is the smallest document that holds a part of the run
    first (the document itself for a repeat within it).  Null and empty texts
    have no units.  Rows with the same id count as one document, so they are
    not repeats of each other.
    """
    rows = texts(documents, key=key, text=text)
    units = arrow_tasks(
        rows, _units, "doc_id long, digest long, start int, length int, n_words int, again boolean, word int")
    later = _later(units)
    # A run goes on as long as each unit begins where the one before it ends.
    units_of = Window.partitionBy("doc_id").orderBy("word", "start")
    joins = F.col("word") == F.lag(F.col("word") + F.col("n_words")).over(units_of)
    runs = (later.withColumn("new", F.when(joins, 0).otherwise(1)).withColumn("run", F.sum("new").over(units_of))
            .groupBy("doc_id", "run")
            .agg(F.min("start").alias("start"), F.max(F.col("start") + F.col("length")).alias("stop"),
                 F.min("word").alias("word"), F.max(F.col("word") + F.col("n_words")).alias("end"),
                 F.sum("n_words").alias("n_words"), F.min("first_id").alias("keep_id")))
    columns = ["doc_id", "word", "end", "start", "stop", "keep_id"]
    windows = _repeated_windows(rows, min_words)
    # Runs and windows that overlap or touch are one passage.
    order = Window.partitionBy("doc_id").orderBy("word")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    found = runs.where(F.col("n_words") >= min_words).select(columns).unionByName(windows.select(columns))
    return (found.withColumn("fresh", F.coalesce((F.col("word") > reach).cast("int"), F.lit(1)))
            .withColumn("run", F.sum("fresh").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "run")
            .agg(F.min("start").alias("start"), F.max("stop").alias("stop"),
                 (F.max("end") - F.min("word")).cast("long").alias("n_words"), F.min("keep_id").alias("keep_id"))
            .select("doc_id", "start", "stop", "n_words", "keep_id"))


def remove_passages(documents: DataFrame, passages: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with the given ``(doc_id, start, stop)`` spans cut out of the text; other columns stay."""
    spans = (passages.groupBy(F.col("doc_id").alias("__id"))
             .agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("__spans")))
    kept = F.aggregate(
        "__spans", F.struct(F.lit("").alias("text"), F.lit(0).alias("at")),
        lambda done, span: F.struct(
            F.concat(done["text"], F.substring(F.col(text), done["at"] + 1, span["start"] - done["at"])).alias("text"),
            span["stop"].alias("at")),
        lambda done: F.concat(done["text"], F.substring(F.col(text), done["at"] + 1, F.char_length(F.col(text)))))
    joined = documents.join(spans, F.col(key) == F.col("__id"), "left")
    new = F.when(F.col("__spans").isNull(), F.col(text)).otherwise(kept)
    return joined.withColumn(text, new).drop("__id", "__spans")
