"""Prepare a corpus for training: rate, group near copies, cut repeats, drop benchmark leaks, tokenise.

Each stage takes (spark, docs, tables) and returns a DataFrame; ``run`` writes
its result as Parquet below the shared checkpoint folder and reads it back as
the docs of the next one.  ``tables`` is the folder that holds documents,
labels and benchmark.  All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.decontamination import without_benchmark
from foldwise.llm.near_duplicates import near_duplicates
from foldwise.llm.pieces import decode_ids, default_model, encode_texts
from foldwise.llm.quality import fit_quality, score_quality
from foldwise.llm.repeated_passages import remove_repeated_passages
from foldwise.llm.store import stored

#: A text is rejected when most of its neighbours' votes are against it; texts that resemble nothing stay.
LEAST_QUALITY = 0.5
PASSAGE_WORDS = 50


def good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that resemble texts labelled as bad."""
    labelled = spark.read.parquet(f"{tables}/documents.parquet")
    model = fit_quality(labelled, spark.read.parquet(f"{tables}/labels.parquet"))
    bad = score_quality(docs, model).where(F.col("score") < LEAST_QUALITY).select("doc_id")
    return docs.join(bad, "doc_id", "left_anti").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the first document of each group of near copies, by shingles of five words."""
    copies = near_duplicates(docs).where("not kept and doc_id is not null").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def no_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages of PASSAGE_WORDS words or more that an earlier document has."""
    cut = remove_repeated_passages(docs, window=PASSAGE_WORDS)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return cut.select(docs.columns)


def no_benchmark_items(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return without_benchmark(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def tokenised(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Add token_ids, and whether they decode to the text again."""
    encoded = encode_texts(docs, default_model())
    checked = decode_ids(encoded.withColumn("_ids", F.col("token_ids")), default_model())
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return checked.select(*docs.columns, F.col("_ids").alias("token_ids"), same.alias("reversible"))


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicate removal", one_of_each_group),
    ("repeated passage removal", no_repeated_passages),
    ("benchmark decontamination", no_benchmark_items),
    ("tokenisation", tokenised),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents below ``tables``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
