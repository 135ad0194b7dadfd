"""From raw documents to token ids, stage by stage.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the source tables.  Its result is written as Parquet and read again
before the next stage, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm.bpe import default_ranks_path, encode_documents
from orderpulse.llm.mixing import mixed_documents
from orderpulse.llm.near_duplicates import near_duplicates
from orderpulse.llm.repeats import remove_repeats
from orderpulse.llm.toxicity import fit, toxicity
from orderpulse.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier doesn't call toxic."""
    model = fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity(model, spark, F.col("text")) < 0.5)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of similar ones: that with the smallest id.

    Documents without an id can't be told apart and all stay.
    """
    first = near_duplicates(docs).where("doc_id = class_id").select(F.col("doc_id").alias("kept_id")).distinct()
    kept = docs.join(first, F.col("doc_id") == F.col("kept_id")).dropDuplicates(["doc_id", "text"])
    return kept.select(*docs.columns).union(docs.where("doc_id IS NULL"))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents without the passages that occur elsewhere; those left without text go."""
    cut = remove_repeats(docs)
    rest = cut.where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    return rest.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the byte where each token ends."""
    return encode_documents(docs, default_ranks_path()).select("doc_id", "ids", "ends")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeats),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
