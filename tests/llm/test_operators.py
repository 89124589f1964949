"""Each corpus operator against its plain version, on small rows built here
with nulls, empty and long texts, ties, repeated rows and extra columns."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandlens.llm import licences, quality, toxicity
from demandlens.llm.chat import chat_texts
from demandlens.llm.decontamination import benchmark_overlap
from demandlens.llm.packing import best_fit, pack_documents
from demandlens.llm.simhash import near_duplicates
from demandlens.llm.suffixes import remove_repeats
from demandlens.llm.topk import nearest, whole_numbers
from demandlens.llm.warc import archive_folder, read_archives, write_archives
from tests.llm import plain

DOCS = "doc_id long, text string, removed string, key long"


def invented(seed, count, words=120):
    """Made-up texts for these tests; some share passages and some differ in a word."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["th", "er", "on", "é", "ka", "lu"]) for _ in range(rng.randint(1, 4)))
    passage = " ".join(word() for _ in range(90))
    texts = []
    for i in range(count):
        text = " ".join(word() for _ in range(rng.randint(1, words)))
        texts.append(f"{text[:50]}{passage}{text[50:]}" if i % 4 == 0 else text)
    copies = [t.replace("ka", "lu", 1) for t in texts[:5]]
    return [*texts, *copies, texts[0], "a" * 700, "ab" * 300, "", " \n ", "It's <|endoftext|> ONE, two... three!"]


@pytest.fixture(scope="module")
def rows():
    texts = invented(3, 40)
    return [*((i, t, "own", 7) for i, t in enumerate(texts)), (500, None, "own", 7), (1, texts[1], "own", 7)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_packing_places_every_token_once(docs, rows):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = pack_documents(docs, capacity=256).toPandas()
    want = sorted((i, *piece) for i, text, *_ in rows for piece in plain.pieces_of(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], 256))
    assert sorted(map(tuple, got[["doc_id", "piece", "start", "length", "ids_crc32"]].to_numpy().tolist())) == want
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]] and sequence.length.sum() <= 256
    # Packing by parts may cost a sequence or two against one best-fit over all pieces.
    assert got.sequence_id.nunique() <= len(best_fit(got.length.to_numpy(), 256)[2]) + 2


def test_best_fit_takes_the_tightest_bin():
    bins, offsets, used = best_fit(np.array([6, 7, 3, 4]), 10)
    assert bins.tolist() == [1, 0, 0, 1] and offsets.tolist() == [0, 0, 7, 6] and used.tolist() == [10, 10]


@pytest.mark.parametrize("together", [1000, 0])
def test_repeats_are_removed_to_the_byte(docs, rows, monkeypatch, together):
    monkeypatch.setattr("demandlens.llm.suffixes.RUNS_TOGETHER", together)
    got = remove_repeats(docs, 200, whole_characters=False).select("doc_id", "text", "removed", "key").collect()
    want = plain.repeats_removed([r[1] for r in rows], 200)
    assert sorted((r.doc_id, bytes(r.text), [tuple(s) for s in r.removed], r.key) for r in got) == sorted(
        (row[0], kept, spans, 7) for row, (spans, kept) in zip(rows, want))


def test_removed_repeats_leave_whole_characters(docs):
    assert remove_repeats(docs).filter(F.col("text").contains("�")).count() == 0


def test_simhash_groups(docs, rows):
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    prints = {i: plain.simhash(text, 3) for i, text, *_ in rows}
    groups = plain.components(prints, 2)
    assert got == {i: (f"{prints[i]:016x}", groups[i]) for i in prints}


@pytest.mark.parametrize("max_bits", [1, 2])
def test_all_close_fingerprints_are_linked(max_bits):
    from demandlens.llm.simhash import close_links
    rng = np.random.default_rng(5)
    prints = np.unique(np.uint64(1 << 40) ^ (np.uint64(1) << rng.integers(0, 9, 60, np.uint64)) ^ (np.uint64(1) << rng.integers(0, 9, 60, np.uint64)))
    a, b = close_links(np.zeros(len(prints), int), prints.view(np.int64), np.arange(len(prints)), max_bits)
    label = np.arange(len(prints))
    label[np.maximum(a, b)] = np.minimum(a, b)
    want = plain.components(dict(enumerate(prints.tolist())), max_bits)
    assert {i: int(label[i]) for i in want} == want


def test_benchmark_overlap(spark, docs, rows):
    passage = rows[0][1].split(" ")
    items = [(1, " ".join(passage[20:60]).upper().replace("É", "é")), (2, "one two"), (10, "TWO three"), (3, None), (4, ""), (None, "three"), (1, "ab" * 300)]
    got = benchmark_overlap(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    want = plain.benchmark_hits([r[1] for r in rows], items)
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got) == sorted((row[0], *found) for row, found in zip(rows, want))
    assert any(r.n_hit for r in got)


def test_nearest_vectors_are_exact(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-4, 5, (60, 6)).astype(float)
    data = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(90, None), (91, [1.0, None]), (92, [float("nan")] * 6), (None, [1.0] * 6), (93, [1.0, 2.0])]
    got = nearest(spark.createDataFrame(data, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0, 5)
    want = []
    for q in range(0, 60, 10):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(60), -scores)).tolist() if i != q][:5]
        want += [(q, rank, i, int(scores[i])) for rank, i in enumerate(best, 1)]
    assert sorted(map(tuple, got.collect())) == want


def test_vectors_that_are_not_finite_take_no_part(spark):
    data = [(0, [1.0, 0.5]), (1, [0.5, 0.5]), (2, [0.25, -1.0]), (3, [float("inf"), 1.0]), (4, [float("nan"), 9.0]), (5, [1.0, float("-inf")])]
    vectors = spark.createDataFrame(data, "vec_id long, embedding array<float>").withColumn("embedding", whole_numbers(F.col("embedding")))
    got = nearest(vectors, F.col("vec_id").isin(0, 3, 4), 5).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 256 * 128 + 128 * 128), (0, 2, 2, 256 * 64 - 128 * 256)]


def test_chats_keep_the_longest_snapshot(spark):
    # Made-up chat turns.
    said = [("user", "hi"), ("assistant", "hello"), ("user", None), ("assistant", "well")]
    turns = [(c, t, *said[t]) for c, n in ((1, 2), (2, 4), (3, 4), (4, 3)) for t in range(n)]
    turns += [(5, t, "user", str(t)) for t in range(600)] + [(6, t, "user", str(t)) for t in range(300)] + [(1, 0, "user", "hi")]
    got = chat_texts(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).orderBy("conv_id", "part").collect()
    assert {r.conv_id for r in got} == plain.maximal_conversations(turns) == {2, 5}
    assert got[0].text.startswith("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n<|im_start|>user\n<|im_end|>")
    assert "".join(r.text for r in got if r.conv_id == 5) == "".join(f"<|im_start|>user\n{t}<|im_end|>\n" for t in range(600))


def test_chats_of_any_length_are_cut_into_parts(spark):
    # Made-up chat turns: one number, no number, and a snapshot of the first conversation.
    turns = [(1, 3, "user", f"{'same start ' * 30}{i:04}") for i in range(700)] + [(None, None, "user", f"{i:04}") for i in range(600)]
    turns += [(1, 9, "user", "bye"), (2, 0, "user", "hi")] + [(3, *t[1:]) for t in turns[:700]]
    got = chat_texts(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(5)).orderBy("conv_id", "part").collect()
    assert [(r.conv_id, r.part, r.n_turns) for r in got] == [
        (None, 0, 256), (None, 1, 256), (None, 2, 88), (1, 0, 256), (1, 1, 256), (1, 2, 189), (2, 0, 1)]
    for conv in (None, 1):
        said = [t[3] for t in turns if t[0] == conv]
        assert "".join(r.text for r in got if r.conv_id == conv) == "".join(f"<|im_start|>user\n{t}<|im_end|>\n" for t in said)


def test_archived_pages_come_back(spark):
    pages = [(3, "http://a/\r\nX: 1", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "http://b", None), (4, "u", ""), (5, "u", "x\r\n\r\n" * 9), (5, "u", "x\r\n\r\n" * 9)]
    folder = archive_folder(spark)
    archives = write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, "2024-01-01T00:00:00Z")
    got = [tuple(r) for r in read_archives(archives, folder).collect()]
    assert sorted(got, key=str) == sorted(plain.pages_archived([(i, h) for i, _, h in pages]), key=str)
    assert archives.agg(F.sum("records")).first()[0] == len(pages)


def test_classifiers_on_held_out_texts(spark):
    # Made-up insults and junk lines stand for toxic and poor texts.
    good = invented(8, 240, 60)[:240]
    rows = [(i, f"{t} blockhead {t[:9]}" if i % 3 == 0 else t.upper().replace(" ", "!! ") if i % 3 == 1 else t) for i, t in enumerate(good)]
    labels = [(i, int(i % 3 != 1), int(i % 3 == 0)) for i in range(240) if i % 5]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    toxic = {r.doc_id: r.score for r in toxicity.toxicity(docs, toxicity.train(docs, labels)).collect()}
    fine = {r.doc_id: r.score for r in quality.with_quality(docs, quality.train(docs, labels)).collect()}
    held = range(0, 240, 5)
    assert np.mean([(toxic[i] >= 0.5) == (i % 3 == 0) for i in held]) > 0.9
    assert np.mean([(fine[i] >= 0.3) == (i % 3 != 1) for i in held]) > 0.9
    assert all(0 <= s[i] <= 1 for s in (toxic, fine) for i in (900, 901))


def test_licence_notices(spark):
    texts = [*invented(4, 60), "Some words.\nReleased under the MIT License.\nMore words.", "All rights reserved.", "Licensed under CC BY-NC 4.0.", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.notices for r in licences.licence_notices(docs, licences.train()).collect()}
    assert {i: [n.family for n in notices] for i, notices in found.items() if notices} == {len(texts) - 4: ["MIT"], len(texts) - 2: ["CC BY-NC"]}
    notice = found[len(texts) - 4][0]
    assert texts[-4].encode()[notice.start:notice.end] == b"Released under the MIT License.\n"


def test_short_and_unknown_licence_notices(spark):
    want = {"License: MIT": ["MIT"], "License: GPLv3": ["GPL"], "MIT": ["MIT"], "The MIT License (MIT)": ["MIT"], "ISC": ["ISC"],
            "SPDX-License-Identifier: MIT OR Apache-2.0": ["MIT", "Apache"], "Licensed under CC BY-ND 4.0.": ["CC BY-ND"],
            "This tool is licensed under the Eclipse Public License 2.0, see its page.": ["EPL"],
            "This is free and unencumbered software released into the public domain.": ["Unlicense"],
            "License: Foobar-1.0": ["unknown"], "Licensed under the terms of the agreement.": ["unknown"],
            "mit": [], "Boost": [], "See the license file for details.": [], "It was released under pressure.": []}
    docs = spark.createDataFrame(list(enumerate([*want, *invented(4, 60)])), "doc_id long, text string")
    found = {r.doc_id: r.notices for r in licences.licence_notices(docs, licences.train()).collect()}
    assert {text: [n.family for n in found[i]] for i, text in enumerate(want)} == want
    assert not any(found[i] for i in found if i >= len(want))


def test_notices_that_training_has_not_seen(spark):
    # Made-up sentences; the long one has no full stop before or after its notice.
    long = " ".join(f"word{i} of the list" for i in range(60))
    want = {"Released under both the MIT and Apache licenses.": {"MIT", "Apache"}, "Drivers licensed under the age of 21 pay more.": set(),
            "Dual-licensed under GPL-2.0-or-later and BSD-3-Clause.": {"GPL", "BSD"}, "Our nurses are licensed and insured.": set(),
            "This package uses the GNU LGPL v2.1 license for its source code.": {"LGPL"}, "Mozilla released the new browser in May.": set(),
            "You are free to copy and share this text under CC BY-SA 3.0.": {"CC BY-SA"}, "He bought a fishing license at the MIT shop.": set(),
            "The team met in May. All of its code is licensed under the Mozilla Public License 2.0! Thank you.": {"MPL"},
            f"{long} and is licensed under the Apache License 2.0 {long}": {"Apache"}, long: set(), "SIE KAM MIT DEM ZUG": set(), "Published under GPLv3.": {"GPL"},
            "Die USA reden mit.": set(), "DER! MIT! UND": set(), "MIT or Apache 2.0": {"MIT", "Apache"}, "\n.!? \n": set()}
    docs = spark.createDataFrame([*enumerate(want), (None, "MIT"), (None, "MIT")], "doc_id long, text string")
    rows = licences.licence_notices(docs, licences.train()).collect()
    found = {r.doc_id: {n.family for n in r.notices} for r in rows}
    assert {text: found[i] for i, text in enumerate(want)} == want
    assert [r.notices[0].family for r in rows if r.doc_id is None] == ["MIT", "MIT"]
    assert licences.licence_notices(docs.limit(0), licences.train()).count() == 0


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    assert pack_documents(none).count() == remove_repeats(none).count() == near_duplicates(none).count() == 0
    assert benchmark_overlap(none, items).count() == 0 and benchmark_overlap(docs, items).filter("n_hit > 0").count() == 0
    assert nearest(spark.createDataFrame([], "vec_id long, embedding array<double>"), F.lit(True)).count() == 0
