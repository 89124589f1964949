"""Exact removal of byte strings that occur more than once in a corpus.

A repeated string of ``length`` bytes is found by sorting suffixes by their
heads and comparing neighbours. Sorting the suffix of every byte would move
hundreds of times the corpus, so suffixes are sampled by content first:

1. Every window of ``length`` bytes names its anchor, the leftmost smallest
   hash among its ``GRAM_BYTES``-grams. Consecutive windows with one anchor
   form a run, and equal windows have equal anchors. One number record per run
   is range-partitioned by its leading tokens (anchor, whole run), with
   splitters sampled by Spark, and sorted in each bucket. A run whose anchor
   has no equal neighbour holds no repeat. A run that equals another one is
   repeated throughout. What is left are the runs at the edges of repeats.
2. Only for those, the suffixes that start at every byte of the run are
   compared. Their texts travel grouped by anchor. An anchor with very many
   different runs, or one that a splitter may have cut, sends its suffix heads
   one by one instead, range-partitioned on, so that no task gets them all;
   heads at the borders of such buckets are compared across them. Of these,
   only heads that may be the first or last repeated one of their run answer:
   if an equal head elsewhere has the same byte before it, the start before is
   repeated as well, and likewise after it. All windows of a run share its
   anchor, so the first and last repeated one cover what lies between.

Strings are compared as 64-bit hashes within one anchor's 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.llm.keys import KEYS, row_keys
from demandlens.llm.textscan import mix, pieces, running_hash, span_hash, window_hash
from demandlens.llm.workers import prepare_workers
from demandlens.session import cut_lineage

REPEAT_BYTES = 200
GRAM_BYTES = 32
# Different runs of one anchor whose texts are compared in one task.
RUNS_TOGETHER = 1000
# Suffix heads that a task sorts at once.
HEADS_AT_ONCE = 300_000

RUNS = "anchor long, whole long, key long, twin long, start int, span int"
MARKED = "key long, twin long, start int, span int, anchor long, covered boolean, compare boolean, asks boolean, spread boolean"
HEADS = "bucket long, part long, head long, key long, twin long, start int, asks boolean, beside int, body binary"
FOUND = "key long, twin long, first int, last int, border boolean, bucket long, head long, asks boolean"


def multikey_order(*tokens: np.ndarray) -> np.ndarray:
    """Multikey quicksort: order by the first token, then order only the ties
    by the next one, and so on."""
    order = np.argsort(tokens[0], kind="quicksort")
    changes = np.diff(tokens[0][order]) != 0
    for token in tokens[1:]:
        tied = np.flatnonzero(~np.r_[True, changes] | ~np.r_[changes, True])
        if not len(tied):
            break
        group = np.r_[0, np.cumsum(changes)][tied]
        ties = order[tied]
        order[tied] = ties[np.lexsort((token[ties], group))]
        changes |= np.diff(token[order]) != 0
    return order


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every window of ``width`` values, by start."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:count], ahead[width - 1:width - 1 + count])


def anchor_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor, in texts laid end to end: anchor hash,
    hash of the bytes all windows of the run cover, text, first and last start."""
    if len(data) < length:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3
    sums = running_hash(data)
    grams = window_hash(sums, GRAM_BYTES)
    low = np.uint64(0xFFFFFFFF)
    anchors = sliding_min((grams & ~low) | np.arange(len(grams), dtype=np.uint64), length - GRAM_BYTES + 1) & low
    inside = np.zeros(len(data) + 1, np.int32)
    long = np.diff(offsets) >= length
    inside[offsets[:-1][long]] += 1
    inside[offsets[1:][long] - length + 1] -= 1
    starts = np.flatnonzero(np.cumsum(inside[:len(anchors)]))
    if not len(starts):
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3
    own = anchors[starts].astype(np.int64)
    change = np.flatnonzero(np.diff(own))
    first, last = starts[np.r_[0, change + 1]], starts[np.r_[change, len(starts) - 1]]
    text = np.searchsorted(offsets, first, "right") - 1
    return grams[own[np.r_[0, change + 1]]], span_hash(sums, first, last + length), text, first, last


def _runs(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, twins = (batch.column(i).to_numpy() for i in range(2))
            for begin, _, data, offsets in pieces(batch.column(2)):
                anchor, whole, text, first, last = anchor_runs(data, offsets, length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(keys[begin + text]), pa.array(twins[begin + text]),
                     pa.array((first - offsets[text]).astype(np.int32)), pa.array((last - first).astype(np.int32))],
                    names=["anchor", "whole", *KEYS, "start", "span"])
    return run


def _whole(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    batches = [b for b in batches if b.num_rows]
    return pa.Table.from_batches(batches).combine_chunks() if batches else None


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort one bucket of runs and say which are repeated throughout
    (covered) and which have to be compared start by start."""
    table = _whole(batches)
    if table is None:
        return
    anchor, whole = table["anchor"].to_numpy(), table["whole"].to_numpy()
    order = multikey_order(anchor, whole)
    anchor, whole = anchor[order], whole[order]
    new_anchor = np.r_[True, np.diff(anchor) != 0]
    new_class = new_anchor | np.r_[True, np.diff(whole) != 0]
    of_class, of_anchor = np.cumsum(new_class) - 1, np.cumsum(new_anchor) - 1
    copies = np.bincount(of_class)[of_class]
    rows = np.bincount(of_anchor)[of_anchor]
    classes = np.bincount(of_anchor[new_class])[of_anchor]
    border = (anchor == anchor[0]) | (anchor == anchor[-1])
    covered = copies > 1
    compare = new_class & ((classes > 1) | border)
    kept = np.flatnonzero(covered | compare)
    rest = table.take(pa.array(order[kept]))
    yield from pa.table({
        "key": rest["key"], "twin": rest["twin"], "start": rest["start"], "span": rest["span"], "anchor": rest["anchor"],
        "covered": covered[kept], "compare": compare[kept], "asks": ~covered[kept],
        "spread": (border | (classes > RUNS_TOGETHER))[kept]}).combine_chunks().to_batches()


def bytes_beside(data: np.ndarray, at: np.ndarray, length: int, opens: np.ndarray, closes: np.ndarray) -> np.ndarray:
    """The bytes before and after each window, each plus one, in one number;
    0 stands for the byte beyond the first or last window of a run."""
    before = np.where(opens, 0, data[np.maximum(at - 1, 0)].astype(np.int32) + 1)
    after = np.where(closes, 0, data[np.minimum(at + length, len(data) - 1)].astype(np.int32) + 1)
    return (before << 9 | after).astype(np.int32)


def inside_repeat(group: np.ndarray, beside: np.ndarray) -> np.ndarray:
    """Which windows have equal ones (of the same ``group``) that go on alike
    before them, and equal ones that go on alike after them."""
    inside = np.ones(len(group), bool)
    for side in (beside >> 9, beside & 511):
        _, of, copies = np.unique(group << 9 | side, return_inverse=True, return_counts=True)
        inside &= (copies[of] > 1) & (side > 0)
    return inside


def _heads(length: int):
    """The texts of runs to compare, or for spread runs each suffix head."""
    names = [c.split()[0] for c in HEADS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, twins, runs = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(3)
            for begin, end, data, offsets in pieces(batch.column(2)):
                part = runs[begin:end]
                text = np.repeat(np.arange(end - begin), np.diff(part.offsets.to_numpy()))
                start, span, anchor, asks, spread = (part.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(5))
                first = offsets[text] + start
                near = np.flatnonzero(~spread)
                raw = data.tobytes()
                bodies = [raw[a:b] for a, b in zip(first[near].tolist(), (first + span + length)[near].tolist())]
                zeros = np.zeros(len(near), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                    anchor[near], zeros, zeros, keys[begin + text[near]], twins[begin + text[near]], start[near], asks[near], zeros.astype(np.int32))]
                    + [pa.array(bodies, pa.binary())], names=names)
                far = np.flatnonzero(spread)
                if not len(far):
                    continue
                run_of = np.repeat(far, span[far] + 1)
                step = np.arange(len(run_of)) - np.repeat(np.cumsum(span[far] + 1) - span[far] - 1, span[far] + 1)
                at = first[run_of] + step
                head = span_hash(running_hash(data), at, at + length)
                bucket = mix(head ^ anchor[run_of].view(np.uint64))
                key, begins = keys[begin + text[run_of]], (start[run_of] + step).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                    bucket.view(np.int64), mix(key.view(np.uint64) + begins.astype(np.uint64)).view(np.int64),
                    head.view(np.int64), key, twins[begin + text[run_of]], begins, asks[run_of], bytes_beside(data, at, length, step == 0, step == span[run_of]))]
                    + [pa.nulls(len(at), pa.binary())], names=names)
    return run


def suffix_heads(rows: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place in its run and hash of each suffix head that some rows stand
    for: all starts of a run's text, or the one head a row names itself."""
    single = rows["body"].is_null().to_numpy()
    near, far = np.flatnonzero(~single), np.flatnonzero(single)
    owners, steps, heads = [far], [np.zeros(len(far), np.int64)], [rows["head"].to_numpy()[far]]
    for begin, _, data, offsets in pieces(rows["body"].take(pa.array(near)).combine_chunks()):
        starts = np.diff(offsets) - length + 1
        of = np.repeat(np.arange(len(starts)), starts)
        step = np.arange(len(of)) - np.repeat(np.cumsum(starts) - starts, starts)
        at = offsets[of] + step
        owners.append(near[begin + of])
        steps.append(step)
        heads.append(span_hash(running_hash(data), at, at + length).view(np.int64))
    return np.concatenate(owners), np.concatenate(steps), np.concatenate(heads)


def _repeated_heads(length: int):
    """Sort the suffix heads of one bucket, compare neighbours, and return the
    first and last repeated start of each run that asks. The heads next to
    the bucket's borders are returned as well, for comparison across them."""
    names = [c.split()[0] for c in FOUND.split(", ")]

    def found(key, twin, first, last, border, bucket, head, asks) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (
            key, twin, first.astype(np.int32), last.astype(np.int32), np.full(len(key), border), bucket, head, asks)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _whole(batches)
        if table is None:
            return
        table = table.sort_by([("bucket", "ascending")])
        bucket = table["bucket"].to_numpy()
        # Anchors are compared one after another, about HEADS_AT_ONCE heads at a time.
        heads_of = np.maximum(pc.fill_null(pc.binary_length(table["body"]), length).to_numpy() - length + 1, 1)
        share = np.cumsum(heads_of) // HEADS_AT_ONCE
        cuts = np.searchsorted(bucket, np.unique(bucket[np.flatnonzero(np.diff(share)) + 1]))
        cuts = np.unique(np.r_[0, cuts, len(bucket)])
        for begin, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            rows = table.slice(begin, end - begin)
            owner, step, head = suffix_heads(rows, length)
            group, key, twin, start = (rows[c].to_numpy() for c in ("bucket", *KEYS, "start"))
            asks = rows["asks"].to_numpy()
            order = multikey_order(group[owner], head)
            owner, step, head = owner[order], step[order], head[order]
            same = (np.diff(head) == 0) & (np.diff(group[owner]) == 0)
            hits = np.flatnonzero(np.r_[False, same] | np.r_[same, False])
            inner = inside_repeat(np.r_[0, np.cumsum(~same)][hits], rows["beside"].to_numpy()[owner[hits]].astype(np.int64))
            hits = hits[asks[owner[hits]] & ~inner]
            runs, at = np.unique(owner[hits], return_inverse=True)
            first, last = np.full(len(runs), 1 << 30), np.full(len(runs), -1)
            np.minimum.at(first, at, step[hits])
            np.maximum.at(last, at, step[hits])
            yield found(key[runs], twin[runs], start[runs] + first, start[runs] + last, False, group[runs], group[runs], asks[runs])
            ends = np.unique([0] * (begin == 0) + [len(head) - 1] * (end == len(bucket))).astype(np.int64)
            at, place = owner[ends], start[owner[ends]] + step[ends]
            yield found(key[at], twin[at], place, place, True, group[at], head[ends], asks[at])
    return run


def _cut(whole_characters: bool, text_type: pa.DataType):
    """Take the covered bytes out of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in pieces(batch.column(1)):
                covers = batch.column(2)[begin:end]
                covers = covers.fill_null(pa.scalar([], covers.type))
                text = np.repeat(np.arange(end - begin), np.diff(covers.offsets.to_numpy()))
                first, last = (covers.flatten().field(i).to_numpy() for i in range(2))
                edges = np.zeros(len(data) + 1, np.int32)
                np.add.at(edges, offsets[text] + first, 1)
                np.add.at(edges, offsets[text] + last, -1)
                gone = np.cumsum(edges[:-1]) > 0
                if whole_characters and len(data):
                    leads = np.flatnonzero((data & 0xC0) != 0x80)
                    gone = np.repeat(np.logical_and.reduceat(gone, leads), np.diff(np.r_[leads, len(data)]))
                kept_before = np.r_[0, np.cumsum(~gone)]
                kept = pa.Array.from_buffers(pa.large_binary(), end - begin, [
                    None, pa.py_buffer(kept_before[offsets].astype(np.int64)), pa.py_buffer(data[~gone].tobytes())])
                at_edge = np.zeros(len(data) + 1, bool)
                at_edge[offsets] = True
                begins = np.flatnonzero(gone & (np.r_[True, ~gone[:-1]] | at_edge[:-1])) if len(data) else np.zeros(0, int)
                stops = np.flatnonzero(gone & (np.r_[~gone[1:], True] | at_edge[1:])) + 1 if len(data) else begins
                of = np.searchsorted(offsets, begins, "right") - 1
                spans = pa.StructArray.from_arrays([pa.array((x - offsets[of]).astype(np.int32)) for x in (begins, stops)],
                                                   names=["start", "end"])
                removed = pa.ListArray.from_arrays(pa.array(np.searchsorted(begins, offsets).astype(np.int32)), spans)
                yield pa.RecordBatch.from_arrays([batch.column(0)[begin:end], kept.cast(text_type), removed],
                                                 names=["row", "kept", "removed"])
    return run


def repeated_starts(docs: DataFrame, length: int = REPEAT_BYTES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Byte ranges (key, twin, first, last) that strings of ``length`` bytes cover
    which also start elsewhere; ranges of one text may overlap."""
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.select(*row_keys(id_col, text_col), F.col(text_col).alias("text"))
    runs = texts.mapInArrow(_runs(length), RUNS)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    marked = cut_lineage(runs.repartitionByRange(tasks, "anchor", "whole", *KEYS, "start").mapInArrow(_mark, MARKED))
    to_compare = marked.filter("compare").groupBy(*KEYS).agg(
        F.collect_list(F.struct("start", "span", "anchor", "asks", "spread")).alias("runs"))
    heads = texts.join(to_compare, KEYS).select(*KEYS, "text", "runs").mapInArrow(_heads(length), HEADS)
    found = cut_lineage(heads.repartitionByRange(tasks, "bucket", "part").mapInArrow(_repeated_heads(length), FOUND))
    across = (found.filter("border").groupBy("bucket", "head")
              .agg(F.collect_list(F.struct(*KEYS, "first", "last", "asks")).alias("heads"))
              .filter(F.size("heads") > 1).select(F.inline("heads")).filter("asks"))
    return (marked.filter("covered").select(*KEYS, F.col("start").alias("first"), (F.col("start") + F.col("span") + length).alias("last"))
            .unionByName(found.filter("not border").select(*KEYS, "first", (F.col("last") + length).alias("last")))
            .unionByName(across.select(*KEYS, "first", (F.col("last") + length).alias("last"))))


def remove_repeats(docs: DataFrame, length: int = REPEAT_BYTES, whole_characters: bool = True,
                   id_col: str = "doc_id", text_col: str = "text", spans_col: str = "removed") -> DataFrame:
    """Remove every byte that a string of ``length`` bytes covers which also
    starts anywhere else in the corpus, in the same text or another.

    Repeats are judged on the input, so all their occurrences go, and they
    never cross texts. Returns every row with ``text_col`` holding what is left
    and ``spans_col``, the maximal removed ranges ``[start, end)`` in bytes.
    With ``whole_characters`` a character stays whole if one of its bytes
    stays; otherwise the text is returned as binary, cut at exact bytes.

    A null text counts as empty and comes back empty. Repeated rows are copies
    of each other, so both lose their repeated strings. Rows without an id are
    told apart by their text. An input column named ``spans_col`` is replaced.
    """
    rows = docs.drop(spans_col)
    covers = repeated_starts(docs, length, id_col, text_col).groupBy(*KEYS).agg(
        F.collect_list(F.struct("first", "last")).alias("covers"))
    others = [c for c in rows.columns if c != text_col]
    keyed = rows.select(*row_keys(id_col, text_col), F.struct(*others).alias("row"), F.col(text_col).alias("text"))
    joined = keyed.join(covers, KEYS, "left").select("row", "text", "covers")
    kind = "string" if whole_characters else "binary"
    schema = f"row {joined.schema['row'].dataType.simpleString()}, kept {kind}, removed array<struct<start:int,end:int>>"
    cut = joined.mapInArrow(_cut(whole_characters, pa.string() if whole_characters else pa.binary()), schema)
    return cut.select(*[F.col("kept").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in rows.columns],
                      F.col("removed").alias(spans_col))
