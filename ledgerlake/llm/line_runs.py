"""Removal of repeated runs of lines with a suffix array built by prefix doubling.

The corpus is a sequence of line ids, and every line starts a suffix.  Round k
names all runs of 2**k lines from the names of their two halves, for the whole
corpus at once.  Suffixes with the same name are one interval of the suffix
array whose longest common prefix is at least 2**k lines.  Only intervals with
two suffixes or more go on to the next round, so the rounds end soon after the
longest repeated run and shrink quickly before that.  Of each interval the
first suffix, by document and line, stays; the others mark lines that repeat.

Everything is DataFrame work: two equi-joins and one aggregation a round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.steps import stored, texts

# A repeated run is removed if it has this many lines or this many words.
MIN_LINES = 2
MIN_WORDS = 25


def _repeated(spark: SparkSession, runs: DataFrame) -> DataFrame:
    """Runs whose name occurs more than once, with the first place of that name."""
    intervals = (runs.groupBy("name").agg(F.count("*").alias("copies"), F.min("doc_id").alias("keep_id"))
                 .where("copies > 1").select("name", "keep_id"))
    runs = runs.join(intervals, "name")
    # The first line is only needed within the document that keeps the run.
    return stored(spark, runs, "runs")


def repeated_line_runs(spark: SparkSession, documents: DataFrame, *, key: str = "doc_id", text: str = "text",
                       min_lines: int = MIN_LINES, min_words: int = MIN_WORDS) -> DataFrame:
    """Line runs to delete: ``doc_id, first_line, last_line, n_lines, keep_id``.

    Lines are numbered from 0 and compared without white space at their ends;
    blank lines are skipped, and ``n_lines`` counts the others.  ``keep_id`` is
    the smallest document with the longest repeated part of the run.  Runs
    that touch are one run.  A run needs ``min_lines`` lines or ``min_words``
    words, so a long line goes on its own and short common lines stay.  Null and empty texts have no lines; rows with the
    same id count as one document and are not repeats of each other.
    """
    cut = F.transform(F.split("text", "\n"), lambda line, place: F.struct(
        place.alias("line"), F.trim(F.translate(line, "\r\t", "  ")).alias("words")))
    cut = F.transform(F.filter(cut, lambda line: line["words"] != ""),
                      lambda line: F.struct(
        line["line"].alias("line"), F.xxhash64(line["words"]).alias("name"),
        F.regexp_count(line["words"], F.lit(r"\S+")).alias("n_words")))
    lines = texts(documents, key=key, text=text).select("doc_id", F.posexplode(cut).alias("pos", "line"))
    lines = lines.select("doc_id", "pos", "line.line", "line.name", "line.n_words")

    runs, length = _repeated(spark, lines), 1
    found = [runs.withColumn("length", F.lit(length))]
    while True:
        halves = runs.select("doc_id", (F.col("pos") - length).alias("pos"),
                             F.col("line").alias("last"), F.col("name").alias("second"))
        longer = (runs.join(halves, ["doc_id", "pos"])
                  .select("doc_id", "pos", "line", F.xxhash64("name", "second").alias("name"), "n_words"))
        length *= 2
        runs = _repeated(spark, longer)
        if runs.isEmpty():
            break
        found.append(runs.withColumn("length", F.lit(length)))
    return _merge(lines, found, min_lines, min_words)


def _merge(lines: DataFrame, found: list[DataFrame], min_lines: int, min_words: int) -> DataFrame:
    """Join the later copies of all rounds to maximal runs."""
    repeated = reduce(DataFrame.unionByName, found)
    # Within the keeping document only a second occurrence of the run repeats.
    inside = Window.partitionBy("doc_id", "length", "name").orderBy("pos")
    own = (repeated.where("doc_id = keep_id").withColumn("turn", F.row_number().over(inside))
           .where("turn > 1").drop("turn"))
    later = repeated.where("doc_id > keep_id").unionByName(own)
    longest = later.groupBy("doc_id", "pos").agg(
        F.max("length").alias("length"), F.max_by("keep_id", "length").alias("keep_id"),
        F.max("n_words").alias("n_words"))
    # Every line of a run has a row.  One that is too short to go alone only
    # counts within a longer run: it has no length, so it neither starts nor extends one.
    alone = (F.col("length") > 1) | (F.col("n_words") >= min_words) | F.lit(min_lines <= 1)
    longest = longest.withColumn("length", F.when(alone, F.col("length")).otherwise(0))
    order = Window.partitionBy("doc_id").orderBy("pos")
    reach = F.max(F.col("pos") + F.col("length")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = (F.col("pos") > reach) | ((F.col("length") == 0) & (F.col("pos") == reach))
    runs = (longest.withColumn("fresh", F.coalesce(apart.cast("int"), F.lit(1)))
            .withColumn("run", F.sum("fresh").over(order)).groupBy("doc_id", "run")
            .agg(F.min("pos").alias("pos"), F.max(F.col("pos") + F.col("length")).alias("end"),
                 F.max_by("keep_id", F.struct("length", -F.col("pos"))).alias("keep_id"),
                 F.sum("n_words").alias("n_words")))
    runs = runs.withColumn("n_lines", F.col("end") - F.col("pos")).where(
        (F.col("n_lines") > 0) & ((F.col("n_lines") >= min_lines) | (F.col("n_words") >= min_words)))
    ends = runs.select("doc_id", "keep_id", "n_lines", "pos", F.explode(F.array("pos", F.col("end") - 1)).alias("at"))
    numbers = lines.select("doc_id", F.col("pos").alias("at"), "line")
    return (ends.join(numbers, ["doc_id", "at"]).groupBy("doc_id", "pos")
            .agg(F.min("line").alias("first_line"), F.max("line").alias("last_line"),
                 F.first("n_lines").alias("n_lines"), F.first("keep_id").alias("keep_id"))
            .select("doc_id", "first_line", "last_line", "n_lines", "keep_id"))


def remove_line_runs(documents: DataFrame, runs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` without the lines of ``runs (doc_id, first_line, last_line)``; other columns stay."""
    spans = (runs.groupBy(F.col("doc_id").alias("__id"))
             .agg(F.collect_list(F.struct("first_line", "last_line")).alias("__runs")))
    kept = F.array_join(F.filter(F.split(F.col(text), "\n"), lambda _, place: ~F.exists(
        "__runs", lambda run: place.between(run["first_line"], run["last_line"]))), "\n")
    joined = documents.join(spans, F.col(key) == F.col("__id"), "left")
    new = F.when(F.col("__runs").isNull(), F.col(text)).otherwise(kept)
    return joined.withColumn(text, new).drop("__id", "__runs")
