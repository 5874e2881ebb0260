"""Grouping of the spelling variants of a corpus' vocabulary.

Two words are near if one inserted, deleted or replaced code point turns one
into the other.  A rare word next to a far more frequent one is taken for a
misspelling of it.

Near words are found by scanning sorted word lists with the edit matrix.  Words
that follow each other in a sorted list share a prefix, so the matrix rows of
that prefix are worked out once for all of them, and a range of words is
skipped as soon as its shared prefix is more than one edit away.  Only two
diagonals of the matrix matter: the scanned word is as long as the searched
one, or one longer.

No task sees the whole list.  Near words agree but for one edit, and so outside
one quarter of their length.  Each word is sent once for each quarter to the
tile of the words that agree with it everywhere else; a tile's list holds the
differing quarters alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.steps import arrow_tasks, stored

QUARTERS = 4
# Rows of whole tiles that a task scans at a time; a larger tile is one scan of its own.
SCAN_ROWS = 200_000
# Searched words that go through a list together.
SEARCH_ROWS = 50_000


def corpus_words(documents: DataFrame, *, min_length: int = 7, letters: str = r"A-Za-zÀ-ÿ") -> DataFrame:
    """``(doc_id, word)`` for every longest run of ``letters`` with ``min_length`` code points or more.

    A to Z become lower case, other letters stay.  Null text has no words.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = F.regexp_extract_all("text", F.lit(f"[{letters}]{{{min_length},}}"), F.lit(0))
    return documents.select("doc_id", F.explode(runs).alias("word")).select(
        "doc_id", F.translate("word", upper, upper.lower()).alias("word"))


def vocabulary(words: DataFrame, *, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``(word, n)`` for the words of ``min_length`` code points or more that occur ``min_count`` times or more."""
    return (words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= min_count))


def _tiles(words: DataFrame, min_length: int) -> DataFrame:
    """Each word once for every quarter and for both lengths that it can have in a pair.

    ``length`` is that of a pair's shorter word; its quarters set the borders.
    ``tile_a`` and ``tile_b`` name the tile by 128 bits of hash over all that
    its words agree in.
    """
    def place(longer: int, quarter: int) -> Column:
        length = F.char_length("word") - longer
        begin = F.floor(length * quarter / QUARTERS).cast("int")
        rest = length - F.floor(length * (quarter + 1) / QUARTERS).cast("int")
        before = F.substring("word", F.lit(1), begin)
        after = F.when(rest > 0, F.substring("word", -rest, rest)).otherwise("")
        part = F.substring("word", begin + 1, F.char_length("word") - begin - rest)
        name = [length, F.lit(quarter), before, after]
        return F.struct(F.xxhash64(*name).alias("tile_a"), F.xxhash64(F.lit("b"), *name).alias("tile_b"),
                        part.alias("part"), F.lit(bool(longer)).alias("longer"),
                        F.lit(quarter == QUARTERS - 1).alias("last"))

    places = F.array(*[place(longer, quarter) for longer in (0, 1) for quarter in range(QUARTERS)])
    return (words.select("word", "n", F.inline(places))
            .where(~F.col("longer") | (F.char_length("word") > min_length)))


def _scan(tile: np.ndarray, codes: np.ndarray, begin: np.ndarray, size: np.ndarray, longer: np.ndarray,
          last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows ``(searched, found)`` whose parts are one edit apart, within sorted tiles.

    A pair whose first difference lies behind the part is left to the tile of
    a later quarter, so that each pair is found once.
    """
    rows = len(tile)
    # Number of code points that a part shares with the one before it; -1 at the start of a tile.
    new = np.ones(rows, dtype=bool)
    new[1:] = tile[1:] != tile[:-1]
    prefix = np.where(new, -1, 0)
    open_ = np.flatnonzero(~new)
    depth = 0
    while len(open_):
        both = open_[(size[open_] > depth) & (size[open_ - 1] > depth)]
        open_ = both[codes[begin[both] + depth] == codes[begin[both - 1] + depth]]
        depth += 1
        prefix[open_] = depth
    ends = np.append(np.flatnonzero(new)[1:], rows)
    tile_of = np.cumsum(new) - 1
    found_a, found_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    searched = np.flatnonzero(~longer)
    starts_of = np.flatnonzero(new)
    searched = searched[ends[tile_of[searched]] - starts_of[tile_of[searched]] > 1]
    for block in range(0, len(searched), SEARCH_ROWS):
        word = searched[block:block + SEARCH_ROWS]
        low, high = starts_of[tile_of[word]], ends[tile_of[word]]
        same, shifted = np.zeros(len(word), np.int8), np.full(len(word), 2, np.int8)
        depth = 0
        while len(word):
            # Each range falls into ranges that share one code point more.
            cuts = np.flatnonzero(prefix <= depth)
            first, stop = np.searchsorted(cuts, low), np.searchsorted(cuts, high)
            count = stop - first
            back = np.repeat(np.arange(len(word)), count)
            at = np.arange(len(back)) - np.repeat(np.cumsum(count) - count, count) + first[back]
            low, high = cuts[at], np.append(cuts, rows)[at + 1]
            word, same, shifted = word[back], same[back], shifted[back]
            # A part that ends here is compared in full; it comes first in its range.
            done = size[low] == depth
            if done.any():
                edits = np.where(size[word] == depth, same, np.where(size[word] == depth - 1, shifted, 2))
                hit = done & (edits == 1)
                found_a.append(word[hit])
                found_b.append(low[hit])
                low = low + done
            # The next row of the matrix, on its two diagonals.
            more = (low < high) & (size[word] >= depth - 1)
            more &= (size[word] != depth) | (same > 0) | last[word]
            word, low, high, same, shifted = word[more], low[more], high[more], same[more], shifted[more]
            if not len(word):
                break
            code = codes[begin[low] + depth]
            length = size[word]
            behind = codes[begin[word] + np.clip(depth - 1, 0, np.maximum(length - 1, 0))]
            ahead = codes[begin[word] + np.clip(depth, 0, np.maximum(length - 1, 0))]
            shifted = np.minimum(shifted + (behind != code if depth else 1), same + 1)
            same = np.where(depth < length, same + (ahead != code), 2)
            keep = np.minimum(same, shifted) <= 1
            word, low, high = word[keep], low[keep], high[keep]
            same, shifted = same[keep].astype(np.int8), np.minimum(shifted[keep], 2).astype(np.int8)
            depth += 1
    return np.concatenate(found_a), np.concatenate(found_b)


def _summaries(batch: pa.RecordBatch | pa.Table) -> pa.RecordBatch:
    """For each word with near words in its tile: their number and the most frequent one."""
    columns = {name: batch.column(name) for name in batch.schema.names}
    tiles = np.stack([columns["tile_a"].to_numpy(), columns["tile_b"].to_numpy()], axis=1)
    border = np.ones(len(tiles), dtype=bool)
    border[1:] = (tiles[1:] != tiles[:-1]).any(axis=1)
    parts = columns["part"].to_pylist()
    codes = np.frombuffer(("".join(parts) + "\0").encode("utf-32-le"), dtype=np.uint32)
    size = np.fromiter(map(len, parts), np.int64, len(parts))
    begin = np.cumsum(size) - size
    longer = columns["longer"].to_numpy(zero_copy_only=False)
    one, two = _scan(np.cumsum(border), codes, begin, size, longer, columns["last"].to_numpy(zero_copy_only=False))
    # Words of equal length find each other; a longer one is only found.
    late = longer[two]
    one, two = np.concatenate([one, two[late]]), np.concatenate([two, one[late]])
    number = columns["n"].to_numpy()
    used, place = np.unique(np.concatenate([one, two]), return_inverse=True)
    words = pc.take(columns["word"], pa.array(used))
    rank = np.empty(len(used), np.int64)
    rank[np.argsort(np.array([w.encode() for w in words.to_pylist()], dtype=object), kind="stable")] = np.arange(len(used))
    order = np.lexsort((rank[place[len(one):]], -number[two], one))
    one, two = one[order], two[order]
    first = np.flatnonzero(np.append(True, one[1:] != one[:-1])) if len(one) else np.zeros(0, np.int64)
    return pa.RecordBatch.from_arrays(
        [pc.take(columns["word"], pa.array(one[first])), pc.take(columns["word"], pa.array(two[first])),
         pa.array(number[two[first]]), pa.array(np.diff(np.append(first, len(one))))],
        ["word", "near", "near_n", "count"])


def _near_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan sorted tiles as they come in; a tile that a batch leaves open waits for its end."""
    waiting: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        waiting.append(batch)
        rows += batch.num_rows
        if rows < SCAN_ROWS:
            continue
        table = pa.Table.from_batches(waiting).combine_chunks()
        last = table.slice(rows - 1)
        open_ = pc.and_(pc.equal(table["tile_a"], last["tile_a"][0]), pc.equal(table["tile_b"], last["tile_b"][0]))
        whole = rows - pc.sum(open_).as_py()
        if whole:
            yield from _batches(table.slice(0, whole))
        waiting, rows = table.slice(whole).to_batches(), rows - whole
    if rows:
        yield from _batches(pa.Table.from_batches(waiting))


def _batches(table: pa.Table) -> Iterator[pa.RecordBatch]:
    yield _summaries(table.combine_chunks().to_batches()[0])


def near_words(words: DataFrame, *, min_length: int = 7) -> DataFrame:
    """``(word, n_near, near, near_n)``: how many near words a word has, and the most frequent one.

    ``words`` holds different words with their counts.  Of equally frequent
    near words the smallest in code-point order is named; words without any
    give no row.
    """
    tiles = (_tiles(words, min_length).repartition("tile_a", "tile_b")
             .sortWithinPartitions("tile_a", "tile_b", "part"))
    found = arrow_tasks(tiles.select("tile_a", "tile_b", "part", "longer", "last", "word", "n"), _near_task,
                        "word string, near string, near_n long, count long")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near")))
    return (found.groupBy("word").agg(F.sum("count").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.order")).alias("near_n")))


def spelling_variants(spark: SparkSession, words: DataFrame, *, min_length: int = 7, min_count: int = 2,
                      ratio: int = 10) -> DataFrame:
    """Group the misspellings among ``words``, a table with one row for each occurrence of a ``word``.

    Returns ``word, form, root, n, n_near, form_n`` for every different word of
    ``min_length`` code points or more with ``min_count`` occurrences or more.
    ``form`` is its most frequent near word if that is ``ratio`` times as
    frequent or more, else null.  ``root`` is the end of the chain of forms,
    and the word itself where there is none.  Null words are left out; an empty
    table gives an empty result.
    """
    counted = stored(spark, vocabulary(words, min_length=min_length, min_count=min_count), "vocabulary")
    near = near_words(counted, min_length=min_length)
    form = F.when(F.col("near_n") >= ratio * F.col("n"), F.col("near"))
    table = stored(spark, counted.join(near, "word", "left").select(
        "word", form.alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(form.isNotNull(), F.col("near_n")).alias("form_n")), "forms")
    # Every turn doubles the steps that a word has gone along its chain.
    hops = table.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = hops.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(spark, hops.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        hops = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return table.join(hops, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
