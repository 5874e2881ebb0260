"""Exact removal of repeated texts, with the most frequent texts treated apart.

Texts are equal when they agree after white space (space, tab to carriage
return) is deleted.  A first pass stores one small row per document with the
SHA-256 of that text.  Misra-Gries counters then find every digest that makes
up more than ``1 / (counters + 1)`` of the rows; their copies are counted and
ranked exactly by partial aggregation, and the few winners are broadcast, so
that rows of very frequent texts never move.  All others are grouped by an
ordinary shuffle, in which no digest can be frequent.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.steps import arrow_tasks, stored, texts

# Counters that a summary holds: its size, whatever the input, and that of the broadcast.
COUNTERS = 1000


def reduce_counters(counts: Counter, size: int) -> Counter:
    """Misra-Gries reduction: keep at most ``size`` counters, lowered by the next largest count."""
    if len(counts) <= size:
        return counts
    cut = sorted(counts.values(), reverse=True)[size]
    return Counter({key: n - cut for key, n in counts.items() if n > cut})


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Candidates that include every digest on more than ``1 / (counters + 1)`` of the rows.

    Each partition is summarised where it is read.  The summaries are dealt by
    digest to a 64th as many tasks, again and again until one is left, so no
    task ever reads much more than 64 of them and only summaries move.
    """
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: Counter = Counter()
        for batch in batches:
            for digest, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                kept[digest] += n
                if len(kept) >= 8 * counters:
                    kept = reduce_counters(kept, counters)
        kept = reduce_counters(kept, counters)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(kept), pa.binary()), pa.array(list(kept.values()), pa.int64())], ["digest", "n"])

    summaries = digests.select("digest", F.lit(1).cast("long").alias("n"))
    parts = summaries.rdd.getNumPartitions()
    summaries = arrow_tasks(summaries, summarise, "digest binary, n long")
    while parts > 1:
        parts = -(-parts // 64)
        summaries = arrow_tasks(summaries.repartition(parts, "digest"), summarise, "digest binary, n long")
    return summaries.select("digest")


def exact_duplicates(spark: SparkSession, documents: DataFrame, *, key: str = "doc_id", text: str = "text",
                     counters: int = COUNTERS) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the one with the most code points stays, then the smallest
    id.  Null text is empty text, and all empty texts are equal.  Of equal texts
    that share the id as well one row stays.  An empty table gives an empty result.
    """
    rows = texts(documents, key=key, text=text)
    bare = F.translate("text", " \t\n\x0b\x0c\r", "")
    rows = stored(spark, rows.select(
        "doc_id", F.monotonically_increasing_id().alias("row"), F.char_length("text").alias("n_chars"),
        F.unhex(F.sha2(F.encode(bare, "UTF-8"), 256)).alias("digest")), "digests")

    best = F.max(F.struct("n_chars", (-F.col("doc_id")).alias("id"), (-F.col("row")).alias("row"))).alias("best")
    candidates = stored(spark, frequent_digests(rows, counters), "frequent")
    winners = stored(spark, rows.join(F.broadcast(candidates), "digest")
                     .groupBy("digest").agg(best, F.count("*").alias("group_size")), "winners")

    frequent = rows.join(F.broadcast(winners), "digest")
    others = rows.join(F.broadcast(winners.select("digest")), "digest", "left_anti")
    groups = others.groupBy("digest").agg(best, F.count("*").alias("group_size"))
    result = frequent.unionByName(others.join(groups, "digest"))
    return result.select("doc_id", (-F.col("best.id")).alias("keep_id"), "group_size",
                         (F.col("row") == -F.col("best.row")).alias("kept"),
                         F.lower(F.hex("digest")).alias("text_sha256"))
