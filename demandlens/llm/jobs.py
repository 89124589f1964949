"""Ready-to-run corpus jobs: ``(spark, tables_folder) -> DataFrame``."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.llm import licences, quality, toxicity
from demandlens.llm.chat import chat_texts
from demandlens.llm.decontamination import benchmark_overlap
from demandlens.llm.divergence import source_divergence
from demandlens.llm.packing import pack_documents
from demandlens.llm.periods import periodic_runs
from demandlens.llm.simhash import near_duplicates
from demandlens.llm.subwords import encode_texts
from demandlens.llm.suffixes import remove_repeats
from demandlens.llm.topk import nearest, whole_numbers
from demandlens.llm.warc import archive_folder, read_archives, write_archives
from demandlens.sources.tables import read_table

# A document is contaminated if at least one word in this many stands in benchmark passages.
CONTAMINATED_PART = 20
GOOD_QUALITY = 0.3
TOXIC = 0.5


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Place of every document in training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, tables, "documents"))


def repeated_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without its repeated 200-byte strings."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    cut = remove_repeats(docs, whole_characters=False)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cut.select("doc_id", (F.octet_length("text") + removed).alias("n_bytes"), removed.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("text", 256).alias("kept_sha256"))


def simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables, "documents")).select("doc_id", "fingerprint", "component_id")


def benchmark_hits(spark: SparkSession, tables: str) -> DataFrame:
    """Words of each document that stand in passages of benchmark items."""
    found = benchmark_overlap(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))


def is_contaminated() -> Column:
    """Whether benchmark passages are a twentieth of a document's words or more."""
    return (F.col("n_hit") > 0) & (CONTAMINATED_PART * F.col("n_hit") >= F.col("n_words"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Five best matches of every 50th vector among all the others."""
    vectors = read_table(spark, tables, "embeddings").withColumn("embedding", whole_numbers(F.col("embedding")))
    return nearest(vectors, F.col("vec_id") % 50 == 0)


def training_chats(spark: SparkSession, tables: str) -> DataFrame:
    """Every logged conversation that no longer one begins with, rendered."""
    return chat_texts(read_table(spark, tables, "conversations"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages and report each record as read back."""
    folder = archive_folder(spark)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return read_archives(write_archives(read_table(spark, tables, "pages"), folder, date), folder)


def is_held_out() -> Column:
    """A fifth of all documents, never used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, learned from labelled ones."""
    docs = read_table(spark, tables, "documents")
    model = quality.train(docs, read_table(spark, tables, "labels").filter(~is_held_out()))
    return quality.with_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document, learned from labelled ones."""
    docs = read_table(spark, tables, "documents")
    model = toxicity.train(docs, read_table(spark, tables, "labels").filter(~is_held_out()))
    return toxicity.toxicity(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def licence_findings(spark: SparkSession, tables: str) -> DataFrame:
    """Licence families that each document's notices name."""
    found = licences.licence_notices(read_table(spark, tables, "documents"), licences.train())
    return found.select("doc_id", F.size("notices").alias("n_notices"),
                        F.array_sort(F.array_distinct("notices.family")).alias("families"), "notices")


def piece_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Number and digest of each document's subword ids, and of their text."""
    encoded = encode_texts(read_table(spark, tables, "documents").select("doc_id", "text"))
    return encoded.select("doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"), "agrees")


def repetition_report(docs: DataFrame) -> DataFrame:
    """Per document: its runs of repeating words, the one with the most periods
    (then the first and shortest-periodic) and digests of all runs and of the
    text without them."""
    found = periodic_runs(docs.select("doc_id", "text"))
    # Numbers of periods are compared by cross-multiplying, so no rounding makes a tie.
    longest = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def source_differences(spark: SparkSession, tables: str) -> DataFrame:
    """How the wording of each source differs from others in its language."""
    return source_divergence(read_table(spark, tables, "documents"))
