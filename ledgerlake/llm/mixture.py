"""Mixes overlapping sources to target weights by minimum-cost flow.

Documents with the same set of sources are interchangeable, so they are summed
to one node each.  A flow carries words from these nodes to the sources up to
their targets.  Passing a node again costs more each time, so words repeat
only where a target needs it and repetitions spread evenly.  The flow tells
how often each group is taken; documents are then chosen by a seeded hash.
"""

from __future__ import annotations

from collections import deque

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.steps import stored
from ledgerlake.session import ship_library

MAX_REPEATS = 3
# Limits of the flow problem, which is solved on one machine.
MAX_GROUPS = 20_000
# Documents of a group are dealt to at most this many lots; one lot is cut to fit.
LOTS = 4096


def source_targets(sizes: dict[str | None, int], weights: list[float], total: float,
                   max_repeats: int = MAX_REPEATS) -> dict[str | None, float]:
    """Share ``total`` by repeating ``weights`` over the sorted sources, null last.

    No target exceeds ``max_repeats`` times its source; what is cut off is
    shared again among the others by weight.
    """
    names = sorted(sizes, key=lambda name: (name is None, name or ""))     # str order is code point order
    weight = {name: weights[place % len(weights)] for place, name in enumerate(names)}
    targets: dict[str | None, float] = {}
    while len(targets) < len(names):
        rest = total - sum(targets.values())
        open_ = [name for name in names if name not in targets]
        unit = rest / sum(weight[name] for name in open_)
        over = [name for name in open_ if weight[name] * unit > max_repeats * sizes[name]]
        targets |= {name: float(max_repeats * sizes[name]) for name in over}
        if not over:
            targets |= {name: weight[name] * unit for name in open_}
    return targets


def route(groups: list[tuple[tuple, int]], targets: dict, max_repeats: int = MAX_REPEATS) -> list[int]:
    """Words to take from each ``(sources, size)`` group so that targets are met at least cost.

    Successive cheapest augmenting paths.  The n-th pass over a group costs n,
    which is convex, so the cheapest flow never repeats one group while
    another that could serve the same source is fresher.
    """
    names = list(targets)
    place = {name: number for number, name in enumerate(names)}
    start, end = 0, 1 + len(groups) + len(names)
    heads: list[int] = []
    room: list[int] = []
    cost: list[int] = []
    edges: list[list[int]] = [[] for _ in range(end + 1)]

    def add(a: int, b: int, capacity: int, price: int) -> None:
        for tail, head, much, price_ in ((a, b, capacity, price), (b, a, 0, -price)):
            edges[tail].append(len(heads))
            heads.append(head)
            room.append(much)
            cost.append(price_)

    for number, (sources, size) in enumerate(groups, 1):
        for turn in range(1, max_repeats + 1):
            add(start, number, size, turn)
        for name in sources:
            add(number, 1 + len(groups) + place[name], max_repeats * size, 0)
    for name in names:
        add(1 + len(groups) + place[name], end, round(targets[name]), 0)
    while True:
        price = [float("inf")] * (end + 1)
        price[start], came, queue, waiting = 0, {}, deque([start]), {start}
        while queue:
            node = queue.popleft()
            waiting.discard(node)
            for edge in edges[node]:
                if room[edge] and price[node] + cost[edge] < price[heads[edge]]:
                    price[heads[edge]] = price[node] + cost[edge]
                    came[heads[edge]] = edge
                    if heads[edge] not in waiting:
                        waiting.add(heads[edge])
                        queue.append(heads[edge])
        if end not in came:
            break
        path, node = [], end
        while node != start:
            path.append(came[node])
            node = heads[came[node] ^ 1]
        much = min(room[edge] for edge in path)
        for edge in path:
            room[edge] -= much
            room[edge ^ 1] += much
    # What came in is the room of the reverse edges to the start.
    return [sum(room[edge] for edge in edges[number] if edge % 2 and heads[edge] == start)
            for number in range(1, len(groups) + 1)]


def fill(sizes: np.ndarray, missing: int, turns: int = 64) -> np.ndarray:
    """Which of ``sizes`` to take so that their sum comes near ``missing``.

    Takes what fits in the given order, then one more if that comes nearer;
    small lots are tried from several starting points.
    """
    best, best_gap = np.zeros(len(sizes), dtype=bool), missing
    for turn in range(min(turns, len(sizes))):
        order = np.roll(np.arange(len(sizes)), -turn)
        more, rest = np.zeros(len(sizes), dtype=bool), missing
        for place in order:
            if 0 < sizes[place] <= rest:
                more[place] = True
                rest -= sizes[place]
        left = order[~more[order] & (sizes[order] > 0)]
        if len(left):
            extra = left[np.argmin(sizes[left])]
            if sizes[extra] - rest < rest:
                more[extra] = True
                rest = sizes[extra] - rest
        if rest < best_gap:
            best, best_gap = more, rest
        if best_gap <= missing // 1000:
            break
    return best


def _fill(lot: pd.DataFrame) -> pd.DataFrame:
    """Choose documents of a lot, in seeded order, for the words that are missing."""
    lot = lot.sort_values(["draw", "doc_id", "size"], kind="stable")
    more = fill(lot["size"].to_numpy(), int(lot["missing"].iloc[0]))
    return lot.assign(more=more)[["doc_id", "group", "size", "passes", "more"]]


def mix(spark: SparkSession, documents: DataFrame, *, weights: list[float], total: float | None = None,
        max_repeats: int = MAX_REPEATS, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Choose how often to take each of ``documents (doc_id, sources array<string>, size)``.

    Returns ``(doc_id, sources, size, repeats)`` for every row and
    ``(source, source_size, target)``.  A document counts for each of its
    different sources (null is a source too) and is taken 0 to ``max_repeats``
    times.  ``total`` is the size of the mix, by default that of all
    documents.  Rows without sources or words are never taken.  The same
    documents and seed give the same mix.
    """
    rows = stored(spark, documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.array_sort(F.array_distinct("sources")).alias("sources"),
        F.coalesce(F.col("size").cast("long"), F.lit(0)).alias("size")), "sizes")
    sums = rows.groupBy("sources").agg(F.sum("size").alias("words"), F.count("*").alias("texts"))
    sums = sums.limit(MAX_GROUPS + 1).collect()
    if len(sums) > MAX_GROUPS:
        raise ValueError(f"more than {MAX_GROUPS} different sets of sources")
    groups = sorted(((tuple(row["sources"] or ()), row["words"], row["texts"]) for row in sums),
                    key=lambda group: [(name is None, name or "") for name in group[0]])
    sizes: dict[str | None, int] = {}
    for sources, words, _ in groups:
        for name in sources:
            sizes[name] = sizes.get(name, 0) + words
    if total is None:
        total = sum(words for _, words, _ in groups)
    targets = source_targets(sizes, weights, total, max_repeats)
    taken = route([(sources, words) for sources, words, _ in groups], targets, max_repeats)

    plan = []
    for (sources, words, count), much in zip(groups, taken):
        passes, rest = divmod(much, words) if words else (0, 0)
        plan.append((list(sources), len(plan), passes, rest, min(LOTS, count // 512 + 1)))
    plan_rows = spark.createDataFrame(plan, "sources array<string>, group int, passes int, rest long, lots int")
    same = F.coalesce(rows["sources"], F.array().cast("array<string>")).eqNullSafe(plan_rows["sources"])
    draw = F.xxhash64(F.lit(seed), "doc_id")
    dealt = (rows.join(F.broadcast(plan_rows), same).drop(plan_rows["sources"])
             .withColumn("draw", draw).withColumn("lot", F.pmod("draw", "lots")))
    # Whole lots are taken while they fit; the next one is cut by document.
    lots = dealt.groupBy("group", "lot").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
    before = F.sum("words").over(Window.partitionBy("group").orderBy("lot")) - F.col("words")
    lots = lots.withColumn("missing", F.col("rest") - before).select("group", "lot", "words", "missing")
    dealt = dealt.join(F.broadcast(lots), ["group", "lot"])
    cut = (F.col("missing") > 0) & (F.col("missing") < F.col("words"))
    whole = dealt.where(~cut).select("doc_id", "group", "size", "passes", (F.col("missing") > 0).alias("more"))
    ship_library(spark)
    part = (dealt.where(cut).select("doc_id", "group", "size", "passes", "missing", "draw").groupBy("group")
            .applyInPandas(_fill, "doc_id long, group int, size long, passes int, more boolean"))
    chosen = whole.unionByName(part).join(F.broadcast(plan_rows.select("group", "sources")), "group")
    repeats = F.when(F.col("size") > 0, F.col("passes") + F.col("more").cast("int")).otherwise(0)
    summary = spark.createDataFrame([(name, sizes[name], targets[name]) for name in targets],
                                    "source string, source_size long, target double")
    return chosen.select("doc_id", "sources", "size", repeats.alias("repeats")), summary
