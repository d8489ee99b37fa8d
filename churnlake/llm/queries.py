"""Corpus jobs over a folder of tables: each function takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm import bpe, exact_dedup, hard_negatives, line_dedup, mixing, near_dedup, ngram_join, passage_quality, rule_stats, toxicity, warc, whitening
from churnlake.llm.labelled import held_out
from churnlake.llm.storage import work_folder

#: Scores from which a document counts as good, and as toxic.
KEEP_FROM, TOXIC_FROM = 0.3, 0.5


def ranks_path() -> str:
    """The rank file of the byte-level vocabulary in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.deduplicate(documents(spark, data_dir)).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes of each document."""
    encoded = bpe.encode(documents(spark, data_dir).select("doc_id", "text"), ranks_path()).drop("text")
    return bpe.decode(encoded, ranks_path()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document, learnt from labelled documents that are not held out."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    model = passage_quality.learn(docs, labels(spark, data_dir))
    return passage_quality.score(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document, learnt from labelled documents that are not held out."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    model = toxicity.learn(docs, labels(spark, data_dir))
    return toxicity.score(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics of each document and whether it stays."""
    return rule_stats.judge(documents(spark, data_dir), labels(spark, data_dir)).withColumnRenamed("id", "doc_id")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_dedup.near_duplicates(documents(spark, data_dir)).withColumnRenamed("id", "doc_id")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's chance to be drawn for a mix with evened sources, languages and topics."""
    return mixing.mix_sources(documents(spark, data_dir)).withColumnRenamed("id", "doc_id")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written as web archives and read back."""
    folder = work_folder(spark, "archives")
    manifest = warc.write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return warc.read_archives(manifest, folder, payload=False).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document has, with what was removed where."""
    return line_dedup.without_repeats(documents(spark, data_dir)).withColumnRenamed("id", "doc_id")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings along the 16 directions in which they vary most, each scaled to variance 1."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(whitening.finite("embedding"))
    steps = vectors.select("vec_id", whitening.fixed_point("embedding", 64, 1_000_000).alias("vector"))
    rows, fit, error = whitening.whiten(steps, "vec_id", "vector")
    away = F.aggregate(
        whitening.differences("vector", fit.n, fit.sums), F.lit(0).cast("decimal(38,0)"),
        lambda total, x: (total + x.cast("decimal(19,0)") * x.cast("decimal(19,0)")).cast("decimal(38,0)"),
    )
    shares = F.array(*(F.lit(float(x / fit.total_variance)) for x in fit.variances)).cast("array<double>")
    return (
        rows.select("id", away.try_cast("long").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
        .select(
            F.col("id").alias("vec_id"), (F.col("place") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"),
            "deviation", "whitened", F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"),
        )
    )


def hard_negative_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding.

    Every seventh row takes the next label, so that labels do not simply follow the vectors' groups.
    """
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(whitening.finite("embedding"))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = vectors.select(F.col("vec_id").alias("id"), label.alias("label"), whitening.fixed_point("embedding", 256).alias("vector"))
    return hard_negatives.mine(rows, F.col("id") % 100 == 0)


def shingle_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of documents with nearly the same three-word shingles that each document belongs to."""
    return ngram_join.ngram_classes(documents(spark, data_dir)).withColumnRenamed("id", "doc_id")
