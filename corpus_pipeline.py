"""From raw documents to token ids: reject poor texts, drop copies, even out the sources, encode.

Each stage takes the documents that the one before it kept, as a table of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm import bpe, exact_dedup, mixing, near_dedup, passage_quality, queries
from churnlake.llm.storage import written


def numbered(docs: DataFrame) -> DataFrame:
    """`docs` with numbers as column names, so that no column clashes with one that a stage adds."""
    return docs.toDF(*(f"_{place}" for place in range(len(docs.columns))))


def column(docs: DataFrame, name: str) -> str:
    """The name that `numbered` gives a column."""
    return f"_{docs.columns.index(name)}"


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose passages score as good text. Empty texts are scored like others."""
    plain = numbered(docs)
    model = passage_quality.learn(docs.select("doc_id", "text"), queries.labels(spark, data_dir))
    scored = passage_quality.score(plain, model, text=column(docs, "text"), keep_text=True)
    return scored.where(F.col("score") >= queries.KEEP_FROM).select(*plain.columns).toDF(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts, also where rows repeat an id or have none."""
    plain, own = numbered(docs), column(docs, "doc_id")
    marked = plain.withColumn("digest", exact_dedup.sha256(exact_dedup.normalised(F.col(column(docs, "text")))))
    verdicts = exact_dedup.deduplicate(docs).groupBy("id", F.col("digest").alias("of")).agg(F.max("kept").alias("stays"), F.count("*").alias("rows"))
    same = F.col(own).eqNullSafe(F.col("id")) & (F.col("digest") == F.col("of"))
    kept = marked.join(verdicts.where("not stays"), same, "left_anti")
    repeated = written(verdicts.where("stays and rows > 1").select("id", "of"), "repeated-rows")
    if not repeated.isEmpty():
        once = kept.join(repeated, same, "left_semi").dropDuplicates([own, "digest"])
        kept = kept.join(repeated, same, "left_anti").unionByName(once)
    return kept.select(*plain.columns).toDF(*docs.columns)


def unlike_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates. Rows that repeat an id stay or go together; rows without one stay."""
    verdicts = near_dedup.near_duplicates(docs)
    dropped = verdicts.groupBy("id").agg(F.max("kept").alias("stays")).where("not stays")
    plain = numbered(docs)
    return plain.join(dropped, F.col(column(docs, "doc_id")) == F.col("id"), "left_anti").toDF(*docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A sample in which sources, languages and topics have their target shares of tokens.

    Documents of categories that have fewer tokens than wanted are repeated.
    """
    plain = numbered(docs)
    uses = mixing.mix_sources(docs).groupBy("id").agg(F.max("copies").alias("copies"))
    drawn = plain.join(uses, F.col(column(docs, "doc_id")).eqNullSafe(F.col("id")))
    return drawn.select(*plain.columns, F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy")).drop("copy").toDF(*docs.columns)


def encoded_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with the token ids of their whole texts."""
    return bpe.encode(docs, queries.ranks_path())


STAGES = [
    ("quality", good_documents),
    ("exact_dedup", distinct_documents),
    ("near_dedup", unlike_documents),
    ("mixing", mixed_documents),
    ("encoding", encoded_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents, each on what the one before has written."""
    docs = queries.documents(spark, data_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
