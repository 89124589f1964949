"""Every stage of the corpus pipeline on rows made up for these tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

# Columns of documents, and some that stages might use for themselves.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars int, key long, twin long, row string, quality string, removed string, "
          "component long, score double")


@pytest.fixture(scope="module")
def tables(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, tables):
    rows = spark.read.parquet(f"{tables}/documents.parquet").where("lang = 'en' AND n_chars BETWEEN 800 AND 4000").orderBy("doc_id")
    benchmark = [r.text for r in spark.read.parquet(f"{tables}/benchmark.parquet").where("text IS NOT NULL").orderBy("item_id").collect()]
    return [r.text for r in rows.join(spark.read.parquet(f"{tables}/labels.parquet").where("quality = 1"), "doc_id").collect()], benchmark


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), 1, 2, "r", "q", "x", 3, 0.5) for i, t in rows], SCHEMA).repartition(2)


def kept(stage, spark, rows, tables):
    docs = frame(spark, rows)
    out = stage(spark, docs, tables)
    assert out.schema.names == docs.schema.names
    assert out.where("key <> 1 OR twin <> 2 OR row <> 'r' OR quality <> 'q' OR removed <> 'x' OR component <> 3 OR score <> 0.5").count() == 0
    assert stage(spark, docs.where(F.lit(False)), tables).count() == 0
    return sorted(((r.doc_id, r.text) for r in out.collect()), key=str)


def test_good_texts_stay(spark, tables, texts):
    good = [(i, t) for i, t in enumerate(texts[0][:8])] + [(None, texts[0][8]), (0, texts[0][9])]
    junk = [(50, "|| $$ ## @@ !! " * 80), (51, None), (52, "")]
    got = kept(pipeline.good_texts, spark, [*good, *junk], tables)
    assert set(good) <= set(got) and (50, junk[0][1]) not in got


def test_one_document_of_each_group_stays(spark, tables):
    rng = random.Random(4)
    text = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(80))
    a, b, c, d = (text() for _ in range(4))
    large = 1 << 62
    rows = [(5, a), (3, a), (3, b), (None, b), (None, c), (None, c), (large + 1, d), (large, d), (9, None), (8, "")]
    assert kept(pipeline.one_of_each_group, spark, rows, tables) == sorted([(3, a), (3, b), (None, c), (large, d), (8, "")], key=str)


def test_repeated_passages_go(spark, tables, texts):
    passage = texts[0][0][:400]
    rows = [(1, f"One. {passage} Two."), (2, f"Three. {passage} Four."), (None, None), (42, "short"), (42, "other")]
    got = kept(pipeline.without_repeats, spark, rows, tables)
    # What stands around the passage in both texts, the "e" before it included, is repeated too.
    assert got == sorted([(1, "OnTwo."), (2, "ThreFour."), (None, ""), (42, "short"), (42, "other")], key=str)


def test_benchmark_passages_go(spark, tables, texts):
    item = max(texts[1], key=len)
    rows = [(1, item), (None, item), (1, texts[0][0]), (None, texts[0][1]), (2, None), (3, "")]
    assert kept(pipeline.uncontaminated, spark, rows, tables) == sorted([(1, texts[0][0]), (None, texts[0][1]), (2, None), (3, "")], key=str)


def test_all_that_is_left_is_packed(spark, tables, texts):
    rows = [(i, t) for i, t in enumerate(texts[0][:5])] + [(None, None), (0, "again")]
    placed = pipeline.packed(spark, frame(spark, rows), tables)
    assert placed.where("piece = 0").count() == len(rows)


def test_stages_follow_each_other(spark, tables):
    placed = pipeline.run(spark, tables)
    docs = spark.read.parquet(f"{tables}/documents.parquet").count()
    assert 0 < placed.select("doc_id").distinct().count() < docs
