"""Clean a document corpus for training and pack it into sequences.

Each stage takes (spark, docs, tables folder) and works on all that the stage
before it kept: drop texts of poor quality, keep one document of each group of
near-duplicates, remove repeated passages, drop documents that hold benchmark
passages, and pack what is left.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.llm import quality
from demandlens.llm.decontamination import benchmark_overlap
from demandlens.llm.jobs import GOOD_QUALITY, is_contaminated, is_held_out
from demandlens.llm.keys import KEYS, row_keys
from demandlens.llm.packing import pack_documents
from demandlens.llm.simhash import near_duplicates
from demandlens.llm.suffixes import remove_repeats
from demandlens.session import shared_root
from demandlens.sources.tables import read_table


def _unused(docs: DataFrame, name: str) -> str:
    """The name, longer if the documents have such a column."""
    return _unused(docs, f"_{name}") if name in docs.columns else name


def _rows_with(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Documents joined with the keys of some, as whole rows beside their keys."""
    return docs.select(*row_keys("doc_id", "text"), F.struct("*").alias("row")).join(keys, KEYS, how)


def good_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the
    labelled rows of the corpus as it stands in ``tables``."""
    model = quality.train(read_table(spark, tables, "documents"), read_table(spark, tables, "labels").filter(~is_held_out()))
    score = _unused(docs, "quality")
    return quality.with_quality(docs, model, score_col=score).filter(F.col(score) >= GOOD_QUALITY).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id;
    one without an id stays only if its group has no other."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *KEYS)).alias("first")
    kept = near_duplicates(docs).groupBy("component").agg(first).select(*(F.col(f"first.{c}").alias(c) for c in KEYS))
    return _rows_with(docs, kept, "left_semi").dropDuplicates(KEYS).select("row.*")


def without_repeats(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents without their repeated passages, with whole characters."""
    cut = remove_repeats(docs, spans_col=_unused(docs, "removed"))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def uncontaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in which benchmark passages are less than a twentieth."""
    found = benchmark_overlap(docs, read_table(spark, tables, "benchmark")).filter(is_contaminated()).select(*KEYS).distinct()
    return _rows_with(docs, found, "left_anti").select("row.*")


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Place of every piece of the remaining documents in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", good_texts),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", without_repeats),
    ("benchmark_passages", uncontaminated),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared
    checkpoint folder and read again by the next stage."""
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
