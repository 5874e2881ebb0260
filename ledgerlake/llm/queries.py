"""Named corpus queries over a folder of tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import (contamination, exact_dedup, languages, line_runs, mixture, passages, quality, similar_sets,
                            token_store, toxicity, wrappers)
from ledgerlake.session import fresh_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> Column:
    """The fold of a document, from the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _predictions(scores: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out to measure it."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    train = labels.where(_fold(5) != 0).select("doc_id", F.col("quality").alias("good"))
    model = quality.fit_quality(documents, train)
    return _predictions(quality.score_quality(documents, model), _fold(5) == 0, 0.3)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out to measure it."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    train = labels.where(_fold(3) != 1).select("doc_id", "toxic")
    model = toxicity.fit_toxicity(spark, documents, train)
    return _predictions(toxicity.score_toxicity(documents, model), _fold(3) == 1, 0.7)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of texts that are equal but for white space."""
    return exact_dedup.exact_duplicates(spark, _table(spark, folder, "documents"))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that an earlier document already holds, with their offsets, for removal."""
    return passages.repeated_passages(spark, _table(spark, folder, "documents"))


def shared_line_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of lines that an earlier document already holds, for removal."""
    return line_runs.repeated_line_runs(spark, _table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain almost or fully."""
    return contamination.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def word_count(text: str = "text") -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix of the sources by weights 1, 2, 3."""
    documents = _table(spark, folder, "documents").select("doc_id", F.array("source").alias("sources"),
                                                          word_count().alias("size"))
    chosen, sources = mixture.mix(spark, documents, weights=[1, 2, 3])
    same = F.element_at("sources", 1).eqNullSafe(F.col("source"))
    return chosen.join(F.broadcast(sources), same).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of every document and look each of them up again."""
    documents, store = _table(spark, folder, "documents"), fresh_folder(spark, "tokens")
    token_store.write_tokens(spark, documents, store, token_store.default_tokenizer())
    return token_store.stored_documents(spark, store, documents)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = wrappers.main_texts(spark, _table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 90% of their three-word shingles."""
    return similar_sets.similar_documents(spark, _table(spark, folder, "documents"), width=3, percent=90)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a fifth of the documents is held out to measure it."""
    documents = _table(spark, folder, "documents")
    model = languages.fit_languages(spark, documents.where(_fold(5) != 0))
    found = languages.identify_languages(documents, model)
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")
