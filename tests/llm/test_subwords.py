"""Subword encoding against the library, over texts made up for these tests."""

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandlens.llm.subwords import SHORT_WORD, PieceCodec, encode_texts

ODD = ["", " ", "  ", "a  b", " x ", "▁", "a▁b ▁▁ c", "\0", "\t\n x\r\n", "😀é́", "<s> <0x41> <unk>", "中文字符 テスト",
       "x" * 3000, "ab" * SHORT_WORD, " " * 70 + "a", "\N{BOM}a�"]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def codec(model):
    return PieceCodec(model)


def same(codec, texts):
    ids, agrees = codec.encode(texts)
    want = codec.library.encode(texts)
    assert ids.to_pylist() == want and all(agrees)
    assert codec.decode(ids) == codec.library.decode(want) == [t.replace("▁", " ") for t in texts]


def test_odd_texts(codec):
    same(codec, ODD)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(max_size=60), min_size=1, max_size=5))
def test_any_texts(codec, texts):
    same(codec, texts)


def test_invented_words(codec):
    rng = random.Random(5)
    same(codec, [" ".join("".join(rng.choices(["ing", "th", "e", "ß", "ou", "st"], k=rng.randint(1, 16))) for _ in range(200)) for _ in range(20)])


def test_words_that_the_library_reads_otherwise_are_reported(codec, model):
    wrong = PieceCodec(model)
    wrong.rank_of = wrong.rank_of.copy()
    wrong.rank_of[wrong.ids["▁the"]] = wrong.rank_of[-1]
    assert wrong.encode(["the cat", "a cat"])[1] == [False, True]


def test_rows(spark):
    rows = [(i, text, "kept") for i, text in enumerate(ODD)] + [(None, None, None), (0, "", "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string")
    got = encode_texts(docs)
    assert got.columns == ["doc_id", "piece_ids", "decoded", "agrees"]
    assert sorted(((r.doc_id, r.decoded) for r in got.collect()), key=str) == sorted(((i, (t or "").replace("▁", " ")) for i, t, _ in rows), key=str)
    assert encode_texts(docs.limit(0)).count() == 0
