"""No row changes what happens to another: missing, repeated and very large ids."""

import pytest
from pyspark.sql import functions as F

from demandlens.llm.decontamination import benchmark_overlap
from demandlens.llm.simhash import near_duplicates
from demandlens.llm.suffixes import remove_repeats
from demandlens.llm.warc import archive_folder, read_archives, write_archives
from tests.llm import plain
from tests.llm.test_operators import invented

LARGE = (1 << 62) + 5


@pytest.fixture(scope="module")
def rows():
    """Made-up rows: 42 has repeats, as its number is the hash of nothing; 7 and null stand for several texts."""
    texts = invented(9, 12)
    shared = texts[0]
    return [(42, shared), (None, None), (None, texts[1]), (None, texts[2]), (7, texts[3]), (7, shared + " end"), (7, texts[5]),
            (LARGE, texts[6]), (LARGE + 1, texts[6]), (LARGE + 2, texts[7]), (1, texts[8]), (1, texts[8]), (2, "")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(2)


def by_text(rows):
    return sorted(rows, key=str)


def test_repeats_are_taken_from_their_own_text(docs, rows):
    got = remove_repeats(docs, 200, whole_characters=False).collect()
    want = plain.repeats_removed([text for _, text in rows], 200)
    assert by_text((r.doc_id, bytes(r.text), [tuple(s) for s in r.removed]) for r in got) == by_text(
        (i, kept, spans) for (i, _), (spans, kept) in zip(rows, want))


def test_benchmark_words_are_counted_in_their_own_text(spark, docs, rows):
    items = [(1, rows[0][1])]
    got = benchmark_overlap(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    want = plain.benchmark_hits([text for _, text in rows], items)
    assert by_text((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got) == by_text((i, *found) for (i, _), found in zip(rows, want))


def test_components_take_any_id(docs, rows):
    got = near_duplicates(docs).collect()
    prints = [plain.simhash(text, 3) for _, text in rows]
    group = plain.components(dict(enumerate(prints)), 2)
    least = {g: min((i for (i, _), own in zip(rows, group.values()) if own == g and i is not None), default=None) for g in group.values()}
    assert by_text((r.doc_id, r.fingerprint, r.component_id) for r in got) == by_text(
        (i, f"{p:016x}", least[group[k]]) for k, ((i, _), p) in enumerate(zip(rows, prints)))
    assert len({r.component for r in got}) == len(least)


def test_every_payload_of_a_page_is_archived(spark):
    # Made-up pages: 3 was crawled twice, and its second payload is also that of 2 and of a page without an id.
    pages = [(3, "a", "<p>old</p>"), (3, "a", "<p>new</p>"), (2, "b", "<p>new</p>"), (None, "c", "<p>new</p>"), (None, "d", "<p>alone</p>")]
    folder = archive_folder(spark)
    archives = write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, "2024-01-01T00:00:00Z")
    got = [tuple(r) for r in read_archives(archives, folder).collect()]
    assert by_text(got) == by_text(plain.pages_archived([(i, h) for i, _, h in pages]))


def test_no_rows(spark, docs):
    none = docs.where(F.lit(False))
    assert near_duplicates(none).count() == remove_repeats(none).count() == 0
