"""Finds benchmark items inside documents by MinHash containment.

An item is short and a document may be long, so their Jaccard similarity says
nothing; what counts is the share of the item's shingles that the document
contains.  Items are partitioned by size.  An item's signature is the smallest
hashes of its shingles, more of them in the partitions of longer items: as
many as a text may miss, plus one.  A document with enough of the item's
shingles therefore always holds one of the signature.  Such pairs are then
verified on all shingles of the item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.steps import arrow_tasks, texts
from ledgerlake.llm.words import hash_spans, shingle_hashes, text_groups, word_spans

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
# Bytes of benchmark text that one pass over the documents searches for.  A
# larger benchmark is searched in several passes, so tasks hold no more.
BLOCK_BYTES = 16 << 20

_SEPARATORS = np.ones(256, dtype=bool)
for _first, _last in (("0", "9"), ("A", "Z"), ("a", "z")):
    _SEPARATORS[ord(_first):ord(_last) + 1] = False
_SEPARATORS[128:] = False


def _shingles(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Shingles of words made of letters and digits; punctuation and case do not count."""
    for row, offsets, raw in text_groups(column):
        starts, ends, first = word_spans(offsets, raw, _SEPARATORS)
        yield row, *shingle_hashes(hash_spans(raw, starts, ends, lower=True), first, width)


def signature_size(n_shingles: int, containment: float = CONTAINMENT) -> int:
    """Signature length in the size partition (a power of two up to the next) of an item."""
    longest = (1 << int(n_shingles).bit_length()) - 1
    return min(n_shingles, int((1 - containment) * longest + 1e-9) + 1)


def _search(items: list[tuple[int, str]], width: int, containment: float):
    """The task that finds ``items`` of at least ``width`` words in batches of documents."""
    sets = []
    for row, hashes, begin in _shingles(pa.array([text for _, text in items], pa.string()), width):
        sets += [np.unique(hashes[a:b]) for a, b in zip(begin[:-1], begin[1:])]
    signatures = [found[:signature_size(len(found), containment)] for found in sets]
    lengths = [len(found) for found in signatures]
    values = np.concatenate(signatures)
    order = np.argsort(values, kind="stable")
    values, owners = values[order], np.repeat(np.arange(len(items)), lengths)[order]
    marks = np.zeros(1 << 22, dtype=bool)
    slot = np.uint64(len(marks) - 1)
    marks[(values & slot).astype(np.int64)] = True

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            found = []
            for row, hashes, begin in _shingles(batch.column(1), width):
                near = np.flatnonzero(marks[(hashes & slot).astype(np.int64)])
                left = np.searchsorted(values, hashes[near], side="left")
                count = np.searchsorted(values, hashes[near], side="right") - left
                near, left, count = near[count > 0], left[count > 0], count[count > 0]
                entry = np.repeat(left - np.cumsum(count) + count, count) + np.arange(count.sum())
                text = np.repeat(np.searchsorted(begin, near, side="right") - 1, count)
                for pair in np.unique(text * len(items) + owners[entry]):
                    text_no, item = divmod(int(pair), len(items))
                    shared = int(np.isin(sets[item], hashes[begin[text_no]:begin[text_no + 1]]).sum())
                    if shared >= containment * len(sets[item]) - 1e-9:
                        found.append((int(ids[row + text_no]), items[item][0], shared, len(sets[item])))
            columns = list(zip(*found)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns],
                                             ["doc_id", "item_id", "n_shared", "n_shingles"])

    return task


def contaminated(documents: DataFrame, benchmark: DataFrame, *, key: str = "doc_id", text: str = "text",
                 containment: float = CONTAINMENT, width: int = SHINGLE_WORDS) -> DataFrame:
    """Pairs ``doc_id, item_id, n_shared, n_shingles, containment`` at or above ``containment``.

    ``benchmark`` has ``item_id`` and ``text``.  Items with fewer words than a
    shingle are searched as a whole; items and texts without words, or null,
    match nothing.  An item that repeats under another id is reported for
    each, and so is a document that repeats.
    """
    columns = "doc_id long, item_id long, n_shared long, n_shingles long"
    documents = texts(documents, key=key, text=text)
    items = texts(benchmark, key="item_id").withColumnRenamed("doc_id", "item_id")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = int(-(-size // BLOCK_BYTES)) or 1
    found = documents.sparkSession.createDataFrame([], columns)
    for number in range(passes):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number)
        by_width: dict[int, list[tuple[int, str]]] = {}
        for item_id, item in sorted(tuple(row) for row in block.collect()):
            words = sum(len(word_spans(offsets, raw, _SEPARATORS)[0]) for _, offsets, raw in text_groups(pa.array([item])))
            if words:
                by_width.setdefault(min(words, width), []).append((item_id, item))
        for words, group in sorted(by_width.items()):
            found = found.unionByName(arrow_tasks(documents, _search(group, words, containment), columns))
    return found.withColumn("containment", F.col("n_shared") / F.col("n_shingles"))
