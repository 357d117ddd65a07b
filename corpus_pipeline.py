"""From raw documents to encoded training text, in five stages.

Each stage takes what the one before kept.  ``run`` writes every stage's result to the shared
checkpoint folder and reads it back, so a lost executor costs at most the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm import decontamination, language_id, near_duplicates, personal_data, piece_codec
from usagelens.llm.queries import piece_model
from usagelens.llm.storage import stored
from usagelens.session import configure


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the languages of the corpus; those without letters or far from all of them go.

    Languages are learned from labelled documents.  A corpus without labels is kept as it is.
    """
    if docs.where("lang is not null and text is not null").isEmpty():
        return docs
    judged = language_id.identify(docs, language_id.train(docs))
    return judged.where("not rejected").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near duplicates, that with the smallest id.

    Repeated rows count once.  If different texts share an id, each is judged by itself.
    """
    repeated = docs.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1 and doc_id is not null")
    if repeated.isEmpty():
        groups = near_duplicates.near_duplicates(docs)
        return docs.join(groups.where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    known = docs.join(repeated, "doc_id", "left")
    keyed = known.withColumn("row_key", F.when(F.col("rows") > 1, F.xxhash64("doc_id", "text")).otherwise(F.col("doc_id")))
    groups = near_duplicates.near_duplicates(keyed, "row_key")
    kept = keyed.join(groups.where("not kept").select("row_key"), "row_key", "left_anti")
    once = kept.where("rows > 1").dropDuplicates(["row_key"])
    return kept.where("rows is null").unionByName(once).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat no passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return decontamination.remove_contaminated(docs, benchmark)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and the text length brought up to date."""
    return personal_data.redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def as_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with the SentencePiece ids of their texts."""
    return piece_codec.encode(docs, piece_model())


STAGES = [
    ("language identification", known_languages),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("personal data", without_personal_data),
    ("piece encoding", as_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages applied to the documents of a data folder."""
    docs = configure(spark).read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
