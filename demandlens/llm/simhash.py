"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

Fingerprints that differ in few bits are found without comparing all pairs.
The 64 bits are split in three segments of at most 23 bits. With two
differing bits one segment agrees exactly, and the next one differs in two
bits at most. The binary Golay code covers all 23-bit words with codewords at
distance 3 or less; the codewords nearest to a segment and to its one-bit
neighbours give several keys (6 at most), and two segments that differ in two
bits always share one. Fingerprints with a common key (exact segment, codeword
of the next) meet in one task, where their distances are verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.llm.components import connected_components
from demandlens.llm.textscan import pieces
from demandlens.llm.keys import KEYS, row_keys
from demandlens.llm.workers import prepare_workers
from demandlens.session import cut_lineage

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
# Shingles whose bits are counted at once.
COUNTED = 50_000
# First bit and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Generator polynomial of the binary Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GOLAY = 0b110001110101


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text: a bit is 1 if more than half of the shingles' XXH64
    hashes have it. Fewer words than a shingle are one; no words give 0."""
    from xxhash import xxh64_intdigest
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    size = min(shingle_words, len(found))
    starts, ends = starts[:len(found) - size + 1].tolist(), ends[size - 1:].tolist()
    counts = np.zeros(64, np.int64)
    for at in range(0, len(starts), COUNTED):
        hashes = np.array([xxh64_intdigest(joined[s:e], SEED) for s, e in
                           zip(starts[at:at + COUNTED], ends[at:at + COUNTED])], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<u8")[0])


def golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the upper 12 bits by the generator, and the message bits
    of the error (of up to 3 bits) that each remainder stands for."""
    upper = np.arange(1 << 12, dtype=np.int64) << 11
    for bit in range(22, 10, -1):
        upper = np.where(upper >> bit & 1, upper ^ (GOLAY << (bit - 11)), upper)
    errors = np.zeros(1 << 11, np.int64)
    for weight in range(1, 4):
        for bits in combinations(range(23), weight):
            word = sum(1 << b for b in bits)
            errors[upper[word >> 11] ^ (word & 0x7FF)] = word >> 11
    return upper, errors


def near_codewords(segment: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Row and codeword index of every codeword that a segment, or one of its
    one-bit neighbours, decodes to."""
    upper, errors = tables
    words = segment[:, None] ^ np.r_[0, 1 << np.arange(23)][None, :]
    index = np.sort((words >> 11) ^ errors[upper[words >> 11] ^ (words & 0x7FF)], axis=1)
    row, column = np.nonzero(np.c_[np.ones(len(index), bool), np.diff(index, axis=1) != 0])
    return row, index[row, column]


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in pieces(batch.column(3)):
                raw = data.tobytes()
                prints = [fingerprint(raw[a:b], shingle_words) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i)[begin:end] for i in range(3)), pa.array(np.array(prints, np.uint64).view(np.int64))], names=[*KEYS, "row", "print"])
    return run


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tables = golay_tables()
    for batch in batches:
        prints = batch["print"].to_numpy()
        bits = prints.view(np.uint64)
        parts = [((bits >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
        for i in range(3):
            row, code = near_codewords(parts[(i + 1) % 3], tables)
            key = (i << 34) | (parts[i][row] << 12) | code
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(prints[row]), batch["node"].take(pa.array(row))],
                                             names=["key", "print", "node"])


def close_links(bucket: np.ndarray, prints: np.ndarray, nodes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of a bucket within ``max_bits`` (2 at
    most) of each other, found in linear time: two of them are at distance 2
    or less exactly if they share a one-bit neighbour (or themselves)."""
    flips = np.r_[np.uint64(0), np.uint64(1) << np.arange(64, dtype=np.uint64)]
    row, flip = np.repeat(np.arange(len(prints)), 65), np.tile(np.arange(65), len(prints))
    shared = prints.view(np.uint64)[row] ^ flips[flip]
    order = np.lexsort((flip > 0, shared, bucket[row]))
    row, shared = row[order], shared[order]
    new = np.r_[True, (np.diff(shared) != 0) | (np.diff(bucket[row]) != 0)]
    head = row[np.flatnonzero(new)[np.cumsum(new) - 1]]
    linked = (head != row) & (np.bitwise_count(prints[head].view(np.uint64) ^ prints[row].view(np.uint64)) <= max_bits)
    pairs = np.unique(np.c_[nodes[head[linked]], nodes[row[linked]]], axis=0)
    return forest(pairs[:, 0], pairs[:, 1])


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few links as keep the same nodes connected: each node to the
    smallest one it is connected with."""
    nodes, at = np.unique(np.r_[a, b], return_inverse=True)
    a, b, root = at[:len(a)], at[len(a):], np.arange(len(nodes))
    while True:
        least = np.minimum(root[a], root[b])
        after = root.copy()
        for end in (a, b, root[a], root[b]):
            np.minimum.at(after, end, least)
        after = after[after]
        if (after == root).all():
            break
        root = after
    moved = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[moved], nodes[root[moved]]


def _links(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        key, prints, nodes = (table[c].to_numpy() for c in ("key", "print", "node"))
        order = np.argsort(key, kind="stable")
        key = key[order]
        same = np.diff(key) == 0
        order = order[np.r_[False, same] | np.r_[same, False]]
        key, prints, nodes = table["key"].to_numpy()[order], prints[order], nodes[order]
        at = 0
        while at < len(key):  # whole buckets, about 20,000 rows at once
            end = int(np.searchsorted(key, key[min(at + 20_000, len(key) - 1)], "right"))
            a, b = close_links(key[at:end], prints[at:end], nodes[at:end], max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])
            at = end
    return run


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint of each document and the component it belongs to when
    fingerprints at most ``max_bits`` (0 to 2) apart are linked.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest
    id that can be reached; then component, a number that only rows of one
    component share, and key and twin (see ``row_keys``). Equal fingerprints are one node, however many
    documents share it. A text without words, also a null one, has fingerprint
    zero and is linked like any other. Repeated rows are kept. Rows with a null
    id are linked but never name a component unless no row with an id is in it
    (then it is null). Other columns are ignored.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    prepare_workers(docs.sparkSession)
    printed = cut_lineage(docs.select(*row_keys(id_col, text_col), F.col(id_col).cast("long").alias("row"), F.col(text_col).alias("text"))
                          .mapInArrow(_fingerprints(shingle_words), "key long, twin long, row long, print long"))
    # A fingerprint is one node, however many rows have it; a component takes the smallest id of its nodes.
    nodes = cut_lineage(printed.groupBy("print").agg(F.min("row").alias("least")).withColumn("node", F.col("print")))
    links = (nodes.select("print", "node").mapInArrow(_keys, "key long, print long, node long").repartition("key")
             .mapInArrow(_links(max_bits), "a long, b long"))
    members = nodes.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = members.select("print", "component").join(members.groupBy("component").agg(F.min("least").alias("component_id")), "component")
    return printed.join(named, "print").select(
        F.col("row").alias("doc_id"), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id", "component", *KEYS)
