"""Differences between sources against exact sums over a dense table."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from demandlens.llm.divergence import share, source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def divergence_plain(rows, top_terms):
    counts, documents, in_lang = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        in_lang[lang or ""].update(terms)
        documents[lang or ""].update(set(terms))

    def shares(counts, kept):
        size = sum(counts[t] for t in kept) + len(kept)
        return {t: 1 + 10**9 * (counts[t] + 1) // size for t in kept}

    out = []
    for (lang, source), own in counts.items():
        kept = [t for t, n in documents[lang].items() if n >= 3]
        p, typical = shares(own, kept), shares(in_lang[lang], kept)
        found = {"pair": [], "term": [((p[t] - typical[t]) ** 2 // typical[t], t) for t in kept if own[t] and p[t] > typical[t]]}
        for (other_lang, other), theirs in counts.items():
            if other_lang == lang and other != source:
                q = shares(theirs, kept)
                found["pair"].append((sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other))
        for part, values in found.items():
            values.sort(key=lambda v: (-v[0], v[1].encode()))
            out += [(lang, source, part, item, value, i) for i, (value, item) in enumerate(values, 1) if part == "pair" or i <= top_terms]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of many small sources, some without terms, a language or a name."""
    rng = random.Random(1)
    words = ["Aa", "b", "é1", "x-y", "cc", "dd", "Ü", *(f"{a}q{b}" for a in "klm" for b in "rstuvw")]
    text = lambda: rng.choice([None, "", " ".join(rng.choices(words, k=rng.randrange(30)))])
    some = [(rng.choice(["en", "de", None, ""]), rng.choice([None, *(f"s{k}" for k in range(14))]), text()) for _ in range(300)]
    return [*some, ("zz", "only", "a b c"), ("yy", "u", ""), ("yy", "v", None), some[0], some[0]]


@pytest.mark.parametrize("sizes", [{}, {"strip_groups": 4, "block_cells": 50}])
def test_all_pairs_and_terms(spark, rows, sizes):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, rank int")
    got = source_divergence(docs, top_terms=9, **sizes)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == divergence_plain(rows, 9)


def test_no_rows(spark):
    assert source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def test_shares_of_large_counts_are_exact(spark):
    count, total = 7 * 10**14 + 3, 8 * 10**15 + 1
    assert spark.range(1).select(share(F.lit(count), F.lit(total))).first()[0] == 1 + 10**9 * count // total
