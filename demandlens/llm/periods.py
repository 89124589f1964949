"""Find stretches of text in which a few words repeat over and over.

A run is a stretch of words with a smallest period that no neighbouring word
extends. Every run holds a Lyndon word of the length of its period, under the
order of the words or under the reverse order, and it is the longest one that
begins there. These longest Lyndon words come from grouping the suffixes of a
text by them, greatest group first, as the first phase of a suffix sorter does.
Each is then extended to both sides for as long as the words repeat.

A run of several periods repeats each of its three-word phrases. So only
stretches of phrases that are frequent in their text are grouped; they hold
every run whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandlens.llm.workers import prepare_workers

PHRASE_WORDS = 3
# Text bytes looked at together; a longer text is looked at alone.
TOGETHER_BYTES = 4 << 20

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


def lyndon_lengths(symbols: list[int]) -> list[int]:
    """Length of the longest Lyndon word that begins at each place.

    Places form groups, ordered by the Lyndon word known for them so far; at
    first that is their symbol. Taken from the greatest group down, the word of
    each place is complete. It then goes to the end of the word of the nearest
    place before it that is still open, and the places that grew alike become a
    group of their own just above the one they leave. This takes linear time.
    """
    count = len(symbols)
    members: list[list[int]] = []
    group, lengths = [0] * count, [1] * count
    places: dict[int, list[int]] = {}
    for i, symbol in enumerate(symbols):
        places.setdefault(symbol, []).append(i)
    for symbol in sorted(places):
        for i in places[symbol]:
            group[i] = len(members)
        members.append(places[symbol])
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    before, after = list(range(-1, count - 1)), list(range(1, count + 1))  # among open places
    current = len(members) - 1
    while current >= 0:
        size, grown = 0, {}
        for i in members[current]:
            if group[i] != current:
                continue
            size = lengths[i]
            left, right = before[i], after[i]
            if right < count:
                before[right] = left
            if left >= 0:
                after[left] = right
                grown[left] = grown.get(left, 0) + 1
        alike: dict[tuple[int, int], list[int]] = {}
        for i, times in grown.items():
            lengths[i] += times * size
            alike.setdefault((times, group[i]), []).append(i)
        for times, old in sorted(alike, reverse=True):
            new, upper = len(members), above[old]
            members.append(alike[times, old])
            for i in members[new]:
                group[i] = new
            below.append(old)
            above.append(upper)
            above[old] = below[upper] = new
        current = below[current]
    return lengths


def shared(data: bytes, a: int, b: int, most: int, step: int) -> int:
    """How many 4-byte symbols agree from places a and b on (step 1) or before
    them (step -1), up to ``most``; found by comparing longer and longer parts."""
    agree, size = 0, 1
    while size and agree < most:
        size = min(size, most - agree)
        at = agree if step > 0 else -agree - size
        if data[4 * (a + at):4 * (a + at + size)] == data[4 * (b + at):4 * (b + at + size)]:
            agree, size = agree + size, 2 * size
        else:
            most, size = agree + size - 1, size // 2
    return agree


def runs_of(symbols: np.ndarray, least_length: int, least_periods: int) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of at least that length and that many periods."""
    symbols = np.unique(symbols, return_inverse=True)[1].astype(np.int32)
    count, data = len(symbols), symbols.tobytes()
    found = set()
    for order in (symbols, symbols.max(initial=0) - symbols):
        periods = np.array(lyndon_lengths(order.tolist()), np.int64)
        place = np.arange(count)
        last = place + periods - 1
        repeats = np.zeros(count, bool)
        within = np.flatnonzero(last + 1 < count)
        repeats[within] = symbols[within] == symbols[last[within] + 1]
        repeats[1:] |= symbols[:-1] == symbols[last[1:]]
        ends: dict[int, int] = {}
        for i in np.flatnonzero(repeats).tolist():
            period = int(periods[i])
            if i + period <= ends.get(period, 0):
                continue  # lies in the run of this period found last
            end = i + period + shared(data, i, i + period, count - i - period, 1)
            start = i - shared(data, i, i + period, i, -1)
            if end - start >= 2 * period:
                ends[period] = end
                if end - start >= max(least_length, least_periods * period):
                    found.add((start, end - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def frequent_stretches(words: np.ndarray, offsets: np.ndarray, least: int, times: int) -> list[tuple[int, int, int]]:
    """Stretches (text, start, end) of at least ``least`` words whose every
    phrase occurs ``times`` times or more in its text; a few others too.

    Phrases are counted by a hash, so a count may be too high but never too low.
    """
    texts = len(offsets) - 1
    text = np.repeat(np.arange(texts), np.diff(offsets))
    if len(words) < PHRASE_WORDS:
        return []
    mixed = text[PHRASE_WORDS - 1:].astype(np.uint64)
    for i in range(PHRASE_WORDS):
        mixed = (mixed ^ words[i:len(words) - PHRASE_WORDS + 1 + i].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    slots = (mixed & np.uint64((4 << int(len(words)).bit_length()) - 1)).astype(np.int64)
    often = (np.bincount(slots)[slots] >= times) & (text[PHRASE_WORDS - 1:] == text[:1 - PHRASE_WORDS])
    # A phrase that crosses into the next text is never frequent, so it parts their stretches.
    edges = np.flatnonzero(np.diff(np.r_[False, often, False])).reshape(-1, 2)
    edges[:, 1] += PHRASE_WORDS - 1
    edges = edges[edges[:, 1] - edges[:, 0] >= least]
    return [(int(text[a]), a - int(offsets[text[a]]), b - int(offsets[text[a]])) for a, b in edges.tolist()]


def find_runs(texts: list[bytes], least_length: int, least_periods: int) -> list[tuple[list[bytes], list[tuple[int, int, int]]]]:
    """Words and runs of each text."""
    words = [text.split() for text in texts]
    offsets = np.cumsum([0, *map(len, words)])
    numbers = pa.array([w for own in words for w in own], pa.large_binary()).dictionary_encode().indices.to_numpy()
    runs: list[list] = [[] for _ in texts]
    # Times that a phrase occurs in a run of period 1, and in a longer one, at least.
    times = min(max(least_length, least_periods) + 1 - PHRASE_WORDS, least_periods - 1)
    if times > 1:
        stretches = frequent_stretches(numbers, offsets, least_length, times)
    else:
        stretches = [(i, 0, len(own)) for i, own in enumerate(words) if own]
    for text, start, end in stretches:
        part = numbers[offsets[text] + start:offsets[text] + end]
        runs[text] += [(start + at, length, period) for at, length, period in runs_of(part, least_length, least_periods)]
    return list(zip(words, runs))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by blanks, with only the first period of each run."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, least_length: int = 6, least_periods: int = 4, text_col: str = "text") -> DataFrame:
    """Add each text's runs of repeating words and the text without them.

    Words are parted by ASCII white space. Returns all columns of ``docs`` but
    the text, then ``runs`` (array of start, length and period in words, by
    start and period), of at least ``least_length`` words and ``least_periods``
    (2 or more) periods, and ``collapsed`` (the words joined by single blanks,
    keeping only the first period of each run).

    A null or empty text has no runs and collapses to an empty one; repeated
    rows are looked at each on their own and an empty table gives no rows.
    Input columns with the names of added ones are left out.
    """
    prepare_workers(docs.sparkSession)
    kept = [c for c in docs.columns if c not in (text_col, "runs", "collapsed")]
    source = docs.select(*kept, F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias(text_col))
    schema = T.StructType([*source.schema.fields[:-1], T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())])
    run_type = pa.list_(pa.struct([(field.name, pa.int64()) for field in RUN]))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(len(kept)).to_pylist()
            first = 0
            while first < len(texts):
                last, size = first + 1, len(texts[first])
                while last < len(texts) and size + len(texts[last]) <= TOGETHER_BYTES:
                    size, last = size + len(texts[last]), last + 1
                found = find_runs(texts[first:last], least_length, least_periods)
                runs = pa.array([[dict(zip(RUN.names, run)) for run in runs] for _, runs in found], run_type)
                collapsed = pa.array([collapse(*one) for one in found], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([*batch.slice(first, last - first).columns[:len(kept)], runs, collapsed],
                                                 names=[*kept, "runs", "collapsed"])
                first = last

    return source.mapInArrow(look, schema)
