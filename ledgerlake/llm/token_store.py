"""Token ids in binary shards with constant-time access by document.

Layout below one folder:

* ``payload``: blocks of documents in ascending id order.  A block holds the
  raw little-endian ids of its documents one after another (two bytes each if
  the vocabulary allows, else four) and their lengths.
* ``index``: minimal perfect hash functions, one for each bucket of document
  keys.  A key's number is its slot, which stores a fingerprint of the key,
  the block and the place in the block.  A key that is not in the store is
  told by its fingerprint.

Both are Parquet tables, so Spark writes and reads them on any file system.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.steps import arrow_tasks, texts
from ledgerlake.llm.tokens import encoder
from ledgerlake.llm.words import mix
from ledgerlake.session import ship_library

END_ID = 0
# A block is closed when it has this many ids; a longer document fills one alone.
BLOCK_IDS = 1 << 19
# Average number of keys of one hash function.
BUCKET_KEYS = 4096

_PAYLOAD = "shard int, block int, n_ids long, width int, doc_ids array<long>, lengths array<long>, payload binary"
_INDEX = "bucket long, levels array<binary>, fingerprints binary, shards binary, blocks binary, places binary"


def _encode_blocks(path: str, width: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        shard, block = TaskContext.get().partitionId(), 0
        kind = np.dtype("<u2" if width == 2 else "<u4")
        keys: list[np.ndarray] = []
        sizes: list[np.ndarray] = []
        parts: list[np.ndarray] = []

        def close() -> pa.RecordBatch:
            ids = np.concatenate(parts)
            values = [[shard], [block], [len(ids)], [width], [np.concatenate(keys)], [np.concatenate(sizes)],
                      [ids.tobytes()]]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()),
                     pa.binary()]
            names = ["shard", "block", "n_ids", "width", "doc_ids", "lengths", "payload"]
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds)], names)

        held = 0
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256)
                ids, counts = encoder(path).encode(part.column(1))
                ends = np.cumsum(counts)
                ids = np.insert(ids, ends, END_ID).astype(kind)
                counts = counts + 1
                ends = np.cumsum(counts)
                done = 0
                while done < len(counts):
                    passed = ends[done - 1] if done else 0
                    # As many documents as fit, one at least when the block is empty.
                    stop = int(np.searchsorted(ends, passed + BLOCK_IDS - held, side="right"))
                    stop = max(stop, done + (not held))
                    if stop > done:
                        keys.append(part.column(0).to_numpy()[done:stop])
                        sizes.append(counts[done:stop])
                        parts.append(ids[passed:ends[stop - 1]])
                        held += int(ends[stop - 1] - passed)
                        done = stop
                    if done < len(counts):
                        yield close()
                        keys, sizes, parts, held, block = [], [], [], 0, block + 1
        if parts:
            yield close()

    return task


def perfect_levels(keys: np.ndarray) -> list[np.ndarray]:
    """A minimal perfect hash function of different 64-bit keys, as bit arrays by level.

    Each level takes the keys that hash to a place of their own; the rest go
    on to the next one.  A key's number is the count of taken places before its own.
    """
    levels = []
    while len(keys):
        place = (mix(keys + np.uint64(len(levels) + 1)) % np.uint64(len(keys) + 1)).astype(np.int64)
        taken = np.bincount(place, minlength=len(keys) + 1) == 1
        levels.append(taken)
        keys = keys[~taken[place]]
    return levels


def perfect_numbers(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The number of each key, or -1 where it is certainly not among those of ``levels``."""
    out, open_, base = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys)), 0
    for level, taken in enumerate(levels):
        place = (mix(keys[open_] + np.uint64(level + 1)) % np.uint64(len(taken))).astype(np.int64)
        hit = taken[place]
        out[open_[hit]] = base + np.cumsum(taken)[place[hit]] - 1
        open_, base = open_[~hit], base + int(taken.sum())
    return out


def _key(doc_ids: np.ndarray, copies: np.ndarray) -> np.ndarray:
    return mix(mix(doc_ids.astype(np.int64).view(np.uint64)) + copies.astype(np.uint64))


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mix(keys ^ np.uint64(0xA5A5A5A5A5A5A5A5)) >> np.uint64(32)).astype(np.uint32)


def _build_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    keys = _key(rows["doc_id"].to_numpy(), rows["copy"].to_numpy())
    levels = perfect_levels(keys)
    order = np.argsort(perfect_numbers(levels, keys))
    column = lambda name: rows[name].to_numpy(np.int32)[order].tobytes()
    return pd.DataFrame([{
        "bucket": rows["bucket"].iloc[0],
        "levels": [len(taken).to_bytes(8, "little") + np.packbits(taken).tobytes() for taken in levels],
        "fingerprints": _fingerprint(keys)[order].tobytes(),
        "shards": column("shard"), "blocks": column("block"), "places": column("place")}])


def _find_in_bucket(wanted: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    if not len(wanted) or not len(index):
        return pd.DataFrame({"doc_id": [], "shard": [], "block": [], "place": []})
    row = index.iloc[0]
    levels = [np.unpackbits(np.frombuffer(bits, np.uint8, offset=8), count=int.from_bytes(bits[:8], "little")).astype(bool)
              for bits in row["levels"]]
    keys = _key(wanted["doc_id"].to_numpy(), wanted["copy"].to_numpy())
    slot = perfect_numbers(levels, keys)
    good = slot >= 0
    good[good] = np.frombuffer(row["fingerprints"], np.uint32)[slot[good]] == _fingerprint(keys[good])
    field = lambda name: np.frombuffer(row[name], np.int32)[slot[good]]
    return pd.DataFrame({"doc_id": wanted["doc_id"].to_numpy()[good], "shard": field("shards"),
                         "block": field("blocks"), "place": field("places")})


def write_tokens(spark: SparkSession, documents: DataFrame, folder: str, tokenizer_path: str, *,
                 key: str = "doc_id", text: str = "text", width: int = 2) -> None:
    """Encode every text, end it with id 0 and write ``folder/payload`` and ``folder/index``.

    Null text is empty text: one id.  Documents that repeat an id are all
    written, next to each other, and found as its copies 0, 1 and so on.
    ``width`` is 2 bytes an id, or 4 for vocabularies of more than 65,536.
    """
    rows = texts(documents, key=key, text=text)
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    arrow_tasks(rows, _encode_blocks(tokenizer_path, width), _PAYLOAD).write.parquet(f"{folder}/payload")
    places = (spark.read.schema(_PAYLOAD).parquet(f"{folder}/payload")
              .select("shard", "block", F.posexplode("doc_ids").alias("place", "doc_id")))
    # Equal ids share a range and thus a shard.
    copy = F.row_number().over(Window.partitionBy("doc_id").orderBy("shard", "block", "place")) - 1
    places = places.withColumn("copy", copy)
    buckets = _buckets(spark, folder)
    ship_library(spark)
    (places.withColumn("bucket", _bucket(buckets)).groupBy("bucket").applyInPandas(_build_bucket, _INDEX)
     .write.parquet(f"{folder}/index"))


def _buckets(spark: SparkSession, folder: str) -> int:
    payload = spark.read.schema(_PAYLOAD).parquet(f"{folder}/payload")
    return (payload.agg(F.sum(F.size("lengths"))).first()[0] or 0) // BUCKET_KEYS + 1


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("doc_id", F.col("copy").cast("int")), F.lit(buckets))


def find_documents(spark: SparkSession, folder: str, keys: DataFrame) -> DataFrame:
    """Where the store holds the given ``doc_id`` rows: ``doc_id, shard, block, place``.

    An id that is given n times finds its first n copies; unknown ids find nothing.
    """
    wanted = (keys.groupBy(F.col("doc_id").cast("long").alias("doc_id")).count()
              .select("doc_id", F.explode(F.sequence(F.lit(0), F.col("count").cast("int") - 1)).alias("copy"))
              .withColumn("bucket", _bucket(_buckets(spark, folder))))
    index = spark.read.schema(_INDEX).parquet(f"{folder}/index")
    ship_library(spark)
    return (wanted.groupBy("bucket").cogroup(index.groupBy("bucket"))
            .applyInPandas(_find_in_bucket, "doc_id long, shard int, block int, place int"))


def read_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored text: ``shard, block, place, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all texts before it; the checksum is that of
    the ids as unsigned 32-bit little-endian integers.
    """
    payload = spark.read.schema(_PAYLOAD).parquet(f"{folder}/payload")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, block, width, lengths, data in zip(*(column.to_pylist() for column in batch.columns)):
                ids = np.frombuffer(data, "<u2" if width == 2 else "<u4").astype("<u4")
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[end - n:end]) for end, n in zip(ends, lengths)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard] * len(sums), pa.int32()), pa.array([block] * len(sums), pa.int32()),
                     pa.array(range(len(sums)), pa.int32()), pa.array(ends - lengths, pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                    ["shard", "block", "place", "within", "n_tokens", "ids_crc32"])

    found = arrow_tasks(payload.select("shard", "block", "width", "lengths", "payload"), task,
                        "shard int, block int, place int, within long, n_tokens long, ids_crc32 long")
    # Ids before a shard, then before a block of it: windows over shards and blocks, not texts.
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    shards = payload.groupBy("shard").agg(F.sum("n_ids").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(before.orderBy("shard")), F.lit(0)).alias("shard_start"))
    blocks = payload.select("shard", "block", F.coalesce(
        F.sum("n_ids").over(before.partitionBy("shard").orderBy("block")), F.lit(0)).alias("block_start"))
    starts = blocks.join(shards, "shard").select(
        "shard", "block", (F.col("shard_start") + F.col("block_start")).alias("base"))
    return found.join(starts, ["shard", "block"]).select(
        "shard", "block", "place", (F.col("base") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def stored_documents(spark: SparkSession, folder: str, keys: DataFrame) -> DataFrame:
    """Look up each ``doc_id`` of ``keys`` and read its ids: ``doc_id, start, n_tokens, ids_crc32``."""
    return (find_documents(spark, folder, keys).join(read_payload(spark, folder), ["shard", "block", "place"])
            .select("doc_id", "start", "n_tokens", "ids_crc32"))


def default_tokenizer() -> str:
    """The byte-level tokenizer of the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
