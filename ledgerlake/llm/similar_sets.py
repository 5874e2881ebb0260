"""Groups documents whose word shingle sets have a high Jaccard similarity, without missing a link.

1. Candidates.  Two sets above the threshold differ in few shingles.  Each set
   is dealt by hash to more slots than that, so similar sets agree in a whole
   slot.  Each set leaves out its most common slots, as many as it has to spare,
   so that a passage shared by many documents does not join them all.  Documents
   with an equal slot are chained; chains give coarse groups.
2. Tiles.  Equal sets of a coarse group are merged.  Groups too large for one
   task are split by size band and hash into tiles, such that every pair whose
   sizes allow the threshold meets in a tile.
3. Links.  Each set gets a bitmap that holds the parity of its shingles by
   hash.  The bits in which two bitmaps differ bound the overlap from above; only
   pairs that pass are intersected exactly, as sorted arrays, and sets that a
   tile has already linked are not compared again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.steps import arrow_tasks, connected_components, stored, texts
from ledgerlake.llm.words import mix, text_shingles

# Shingles that one block of a coarse group may hold; a tile compares two blocks.
BLOCK_SHINGLES = 2_000_000
_BAND = 1.5


def least_overlap(a, b, percent: int):
    """Fewest common shingles of sets of ``a`` and ``b`` shingles at ``percent`` similarity."""
    return -(-percent * (a + b) // (100 + percent))


@lru_cache(maxsize=4096)
def _band(band: int, percent: int) -> tuple[int, int, int]:
    """Largest set size of a band, and the slots and spare slots of its sets."""
    largest = int(np.ceil(_BAND ** (band + 1))) - 1
    differ = (largest + 100 * largest // percent) * (100 - percent) // (100 + percent)
    spare = (differ + 7) // 8
    return largest, differ + 1 + spare, spare


def slot_keys(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a set such that two similar sets always share one, and the deal of each key.

    The low half of a deal's number says how many of its keys the set can
    spare: two similar sets share more keys than that.

    A set belongs to the band of its size and to lower bands that hold sets
    small enough to be similar.  If more slots are empty than there are spare
    ones, a pair might agree in empty slots only; the set is then dealt anew
    by another hash as well, and in the last turn its empty slots count too.
    """
    size, keys, deals = len(shingles), [], []
    band = 0
    while _band(band, percent)[0] < size:
        band += 1
    while band >= 0 and 100 * _band(band, percent)[0] >= percent * size:
        _, slots, spare = _band(band, percent)
        for turn in range(4):
            dealt = shingles if not turn else mix(shingles + np.uint64(turn))
            slot = (dealt % np.uint64(slots)).astype(np.int64)
            filled = np.bincount(slot, minlength=slots) > 0
            low = np.bincount(slot, weights=(dealt & np.uint64(0xFFFFFFFF)).astype(float), minlength=slots)
            high = np.bincount(slot, weights=(dealt >> np.uint64(32)).astype(float), minlength=slots)
            key = mix(low.astype(np.uint64) + mix(high.astype(np.uint64) + np.uint64(band * 4 + turn)))
            key = mix(key + np.arange(slots, dtype=np.uint64))
            enough = slots - filled.sum() <= spare
            keys.append(key[filled] if enough or turn < 3 else key)
            left = spare - int(slots - filled.sum()) if enough else 0
            deals.append(np.full(len(keys[-1]), (band * 4 + turn << 32) + left, np.int64))
            if enough:
                break
        band -= 1
    return np.concatenate(keys), np.concatenate(deals)


def _slot_task(width: int, percent: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, hashes, begin in text_shingles(batch.column(1), width):
                none = np.zeros(0, np.uint64), np.zeros(0, np.int64)
                found = [slot_keys(np.unique(hashes[a:b]), percent) if b > a else none
                         for a, b in zip(begin[:-1], begin[1:])]
                owner = np.repeat(ids[row:row + len(found)], [len(keys) for keys, _ in found])
                keys, deals = (np.concatenate(column) for column in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array(owner), pa.array(deals)], ["slot", "doc_id", "deal"])

    return task


def _telling_slots(slots: DataFrame) -> DataFrame:
    """``(slot, doc_id)`` of slots that several rows have, without those each set can spare.

    All sets rank slots alike, the most common first.  Similar sets share more
    slots than either leaves out, so at least one stays with both.
    """
    common = slots.withColumn("rows", F.count("*").over(Window.partitionBy("slot"))).where("rows > 1")
    rank = F.dense_rank().over(Window.partitionBy("doc_id", "deal").orderBy(F.desc("rows"), "slot"))
    return (common.withColumn("rank", rank).where(F.col("rank") > F.col("deal").bitwiseAND(0xFFFFFFFF))
            .select("slot", "doc_id"))


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of neighbours with the same slot, from rows sorted by slot."""
    last_slot, last_id = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        slots = np.concatenate([last_slot, batch.column(0).to_numpy()])
        ids = np.concatenate([last_id, batch.column(1).to_numpy()])
        same = np.flatnonzero((slots[1:] == slots[:-1]) & (ids[1:] != ids[:-1]))
        pairs = np.unique(np.stack([ids[same], ids[same + 1]]), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])
        last_slot, last_id = slots[-1:], ids[-1:]


def _size_task(width: int):
    """Size of each set, and a sum of its shingles by which equal sets are found."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, hashes, begin in text_shingles(batch.column(1), width):
                sets = [np.unique(hashes[a:b]) for a, b in zip(begin[:-1], begin[1:])]
                sums = np.array([mix(found).sum(dtype=np.uint64) for found in sets], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(sets)), pa.array([len(found) for found in sets], pa.int64()),
                     pa.array(sums)], ["doc_id", "n_shingles", "set_sum"])

    return task


def _set_task(width: int):
    """Sorted shingles of each text, beside the tiles that it belongs to."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, hashes, begin in text_shingles(batch.column(1), width):
                sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(begin[:-1], begin[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(sets)), batch.column(2).slice(row, len(sets)),
                     pa.array(sets, pa.binary())], ["doc_id", "tiles", "shingles"])

    return task


def link_sets(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the sets of a tile exactly as all pairs at ``percent`` or more would."""
    size = np.array([len(found) for found in sets])
    bits = 1 << int(np.clip(np.ceil(np.log2(2 * size.mean() + 1)), 9, 16))
    bitmap = np.zeros((len(sets), bits // 64), dtype=np.uint64)
    for row, found in enumerate(sets):
        odd = np.bincount((found & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
        bitmap[row] = np.packbits(odd.astype(np.uint8)).view(np.uint64)
    open_, links = np.argsort(ids), []
    while len(open_) > 1:
        first, open_ = open_[0], open_[1:]
        reached = [first]
        while reached and len(open_):
            node = reached.pop()
            need = least_overlap(size[node], size[open_], percent)
            differ = np.bitwise_count(bitmap[open_] ^ bitmap[node]).sum(axis=1, dtype=np.int64)
            most = np.minimum((size[node] + size[open_] - differ) // 2, np.minimum(size[node], size[open_]))
            near = np.zeros(len(open_), dtype=bool)
            for place in np.flatnonzero(most >= need):
                other = sets[open_[place]]
                at = np.minimum(np.searchsorted(other, sets[node]), len(other) - 1)
                near[place] = np.count_nonzero(other[at] == sets[node]) >= need[place]
            reached += open_[near].tolist()
            links += [(int(ids[first]), int(ids[other])) for other in open_[near]]
            open_ = open_[~near]
    return links


def _tile_task(percent: int):
    """Link the sets of each tile, from rows sorted by tile."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, ids, sets = None, [], []

        def links() -> pa.RecordBatch:
            found = link_sets(np.array(ids, np.int64), sets, percent) if len(ids) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*found)]
                                              or [pa.array([], pa.int64())] * 2, ["a", "b"])

        for batch in batches:
            for now, doc_id, shingles in zip(*(column.to_pylist() for column in batch.columns)):
                if now != tile:
                    yield links()
                    tile, ids, sets = now, [], []
                ids.append(doc_id)
                sets.append(np.frombuffer(shingles, np.uint64))
        yield links()

    return task


def _tiles(sets: DataFrame, percent: int) -> DataFrame:
    """``(doc_id, tile)`` such that all sets of a coarse group that may be similar meet in a tile.

    A small group is one tile.  Others have tiles of two neighbouring size
    bands each; where these hold too much, the sets are dealt to blocks and
    every two blocks make a tile.
    """
    groups = sets.groupBy("coarse").agg(F.sum("n_shingles").alias("all"), F.count("*").alias("sets"))
    # A little wider than the threshold, so that rounding never parts a pair by two bands.
    band = F.floor(F.log("n_shingles") / float(np.log(100 / percent) * 1.0001))
    lower = F.when(F.col("all") <= BLOCK_SHINGLES, F.array(F.lit(-2).cast("long"))).otherwise(F.array(band - 1, band))
    placed = (sets.join(groups.where("sets > 1"), "coarse")
              .select("doc_id", "coarse", "n_shingles", F.explode(lower).alias("lower")))
    blocks = placed.groupBy("coarse", "lower").agg(
        F.ceil(F.sum("n_shingles") / (2 * BLOCK_SHINGLES)).cast("int").alias("blocks"), F.count("*").alias("sets"))
    block = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.xxhash64(
        "coarse", "lower", F.least(other, block), F.greatest(other, block)))
    return (placed.join(blocks.where("sets > 1"), ["coarse", "lower"])
            .select("doc_id", F.explode(pairs).alias("tile")))


def similar_documents(spark: SparkSession, documents: DataFrame, *, width: int = 5, percent: int = 80,
                      key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row.

    Documents are linked when their sets of ``width``-word shingles, with A-Z
    in lower case, have a Jaccard similarity of at least ``percent`` / 100;
    ``component_id`` is the smallest id reachable by links.  A text with fewer
    words has its whole word sequence as one shingle; null texts and texts
    without words have none and are linked with nothing.  Rows that repeat an
    id are one document: any of them links it.
    """
    rows = texts(documents, key=key, text=text)
    slots = _telling_slots(arrow_tasks(rows, _slot_task(width, percent), "slot long, doc_id long, deal long"))
    chained = arrow_tasks(slots.repartition("slot").sortWithinPartitions("slot", "doc_id"), _chain, "a long, b long")
    coarse = connected_components(spark, chained.distinct())
    coarse = coarse.select(F.col("node").alias("doc_id"), F.col("component").alias("coarse"))
    sizes = arrow_tasks(rows, _size_task(width), "doc_id long, n_shingles long, set_sum long")
    sets = stored(spark, sizes.join(coarse, "doc_id", "left"), "sets")

    same = ["coarse", "n_shingles", "set_sum"]
    grouped = sets.where("coarse is not null and n_shingles > 0")
    firsts = stored(spark, grouped.groupBy(*same).agg(F.min("doc_id").alias("first_id")), "firsts")
    tiles = (_tiles(firsts.withColumnRenamed("first_id", "doc_id"), percent)
             .groupBy("doc_id").agg(F.collect_set("tile").alias("tiles")))
    # Shingles, larger than their text, are made after the join and move only to the tiles.
    # A merge join at any size: the table of tiles grows with the corpus and is not broadcast.
    tiled = arrow_tasks(rows.join(tiles.hint("merge"), "doc_id").select("doc_id", "text", "tiles"), _set_task(width),
                        "doc_id long, tiles array<long>, shingles binary")
    tiled = tiled.select(F.explode("tiles").alias("tile"), "doc_id", "shingles")
    links = arrow_tasks(tiled.repartition("tile").sortWithinPartitions("tile"), _tile_task(percent), "a long, b long")
    components = connected_components(spark, links)

    members = sets.select("doc_id", *same).join(firsts, same, "left")
    return (members.join(components, F.col("first_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id")))
