"""Runs of repeating words against a search over all periods."""

import random

import numpy as np
import pytest

from demandlens.llm.jobs import repetition_report
from demandlens.llm.periods import find_runs, lyndon_lengths, periodic_runs, runs_of


def lyndon_plain(word):
    """Up to the next suffix that is smaller."""
    return [next((j for j in range(i + 1, len(word)) if word[j:] < word[i:]), len(word)) - i for i in range(len(word))]


def runs_plain(word, least_length, least_periods):
    found = []
    for period in range(1, len(word) // 2 + 1):
        start = 0
        while start + period < len(word):
            end = start + period
            while end < len(word) and word[end] == word[end - period]:
                end += 1
            part = word[start:end]
            smallest = all(part[q:] != part[:-q] for q in range(1, period))
            if len(part) >= max(least_length, least_periods * period) and smallest:
                found.append((start, len(part), period))
            start = end - period + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def words_of(rng):
    if rng.random() < 0.5:
        return [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randrange(1, 40))]
    return ([rng.randrange(3) for _ in range(rng.randrange(1, 6))] * 12)[:rng.randrange(1, 40)]


@pytest.mark.parametrize("least_length, least_periods", [(2, 2), (5, 3), (6, 4)])
def test_all_runs_are_found(least_length, least_periods):
    rng = random.Random(least_length)
    for _ in range(1500):
        word = words_of(rng)
        want = runs_plain(word, least_length, least_periods)
        assert lyndon_lengths(word) == lyndon_plain(word)
        assert runs_of(np.array(word), least_length, least_periods) == want
        text = " ".join(map(str, word)).encode()
        assert [sorted(runs) for _, runs in find_runs([b"0 0 0", text, text], least_length, least_periods)[1:]] == [want, want]


def test_long_repetition_takes_linear_time():
    assert runs_of(np.arange(200_000) % 70, 6, 4) == [(0, 200_000, 70)]


def test_rows(spark):
    # Made-up texts: two runs, one run with odd white space, none, and no text.
    rows = [(1, "x a b a b a b a b a c c c c c c d", "r"), (2, "\tno \n no no no\x0bno no", None), (3, "plain words", "r"), (4, "", "r"), (None, None, "r"), (3, "plain words", "r")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(2)
    got = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()), key=str)
    assert got == sorted([(1, [(1, 9, 2), (10, 6, 1)], "x a b c d"), (2, [(0, 6, 1)], "no"), (3, [], "plain words"), (3, [], "plain words"), (4, [], ""), (None, [], "")], key=str)
    assert periodic_runs(docs.limit(0)).count() == 0
    report = {r.doc_id: r for r in repetition_report(docs).collect()}
    assert report[1][1:6] == (2, 10, 6, 1, 6000) and report[4][1:6] == (0, None, None, None, None)
