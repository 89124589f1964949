"""Find benchmark passages inside training documents.

A benchmark item is searched by its windows of consecutive words, and a window
counts only where all of its words stand in a document in order. This is a set
containment join with a prefix filter: a window's shingles are ordered by how
rare they are in the corpus, and since every shingle has to occur, the rarest
one is the only prefix token that has to be joined. Where it occurs, the
window's start follows from the shingle's place in it. The start must leave
room for the window inside the document, and the words around it are compared
one by one.

Benchmark sizes are not bounded here: documents are first thinned by a bit map
of fixed size and then joined with the windows by a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlens.llm.keys import KEYS, row_keys
from demandlens.llm.textscan import SEPARATORS, pieces, running_hash, shingle_hash, span_hash, word_table, words
from demandlens.llm.workers import prepare_workers
from demandlens.session import cut_lineage

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
# Bits of the map that thins out documents' shingles (1 MB), whatever the benchmark's size.
MAP_BITS = 23

WINDOWS = "item_id long, size int, window string, shingle long, place int"


class WordScan:
    """Words of a run of texts, with hashes of each and of their shingles."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.lowered = word_table(SEPARATORS)[data]
        self.starts, self.ends, self.first = words(self.lowered, offsets)
        self.hashes = span_hash(running_hash(self.lowered), self.starts, self.ends)
        self.counts = np.diff(self.first)
        self.raw = None

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every shingle that lies in one text."""
        hashes = shingle_hash(self.hashes, size)
        inside = np.ones(len(hashes), bool)
        for back in range(1, size):
            at = self.first[1:-1] - back
            inside[at[(at >= 0) & (at < len(inside))]] = False
        # A text of fewer words than the shingle lies between two borders that the loop covers.
        place = np.flatnonzero(inside)
        return place, hashes[place]

    def join(self, first: int, end: int) -> list[bytes]:
        if self.raw is None:
            self.raw = self.lowered.tobytes()
        return [self.raw[a:b] for a, b in zip(self.starts[first:end].tolist(), self.ends[first:end].tolist())]


def _windows(window_words: int, shingle_words: int):
    """Each distinct window of an item with all its shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = batch.column(0).to_pylist()
            for begin, end, data, offsets in pieces(batch.column(1)):
                scan = WordScan(data, offsets)
                rows = []
                for text in range(end - begin):
                    first, last = int(scan.first[text]), int(scan.first[text + 1])
                    size = min(window_words, last - first)
                    shingle = min(shingle_words, size)
                    if not size:
                        continue
                    hashes = shingle_hash(scan.hashes[first:last], shingle).view(np.int64).tolist()
                    found = scan.join(first, last)
                    for at in range(last - first - size + 1):
                        window = b" ".join(found[at:at + size]).decode("utf-8", "replace")
                        rows += [(items[begin + text], size, window, hashes[at + place], place)
                                 for place in range(size - shingle + 1)]
                columns = list(zip(*rows)) or [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int32()))],
                    names=[c.split()[0] for c in WINDOWS.split(", ")])
    return run


def bit_map(shingles: DataFrame) -> np.ndarray:
    """Which of 2 ** MAP_BITS slots the shingles' upper bits take, packed."""
    slots = shingles.select(F.shiftrightunsigned("shingle", 64 - MAP_BITS).cast("int").alias("slot")).distinct()
    taken = np.zeros(1 << MAP_BITS, bool)
    taken[slots.toPandas()["slot"].to_numpy(np.int64)] = True
    return np.packbits(taken)


def _in_map(hashes: np.ndarray, packed: np.ndarray) -> np.ndarray:
    slot = (hashes >> np.uint64(64 - MAP_BITS)).astype(np.int64)
    return (packed[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1 == 1


def _count(packed, sizes: list[int]):
    """Occurrences in documents of the shingles in the map, summed by task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in pieces(batch.column(0)):
                scan = WordScan(data, offsets)
                for size in sizes:
                    hashes = scan.shingles(size)[1]
                    values, counts = np.unique(hashes[_in_map(hashes, packed.value)], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts.astype(np.int64))],
                                                     names=["shingle", "n"])
    return run


def _candidates(packed, sizes: list[int], window_words: int):
    """Number of words of each document and its shingles that are in the map,
    with the words before and from there on that a window can reach."""
    kind = pa.struct([("shingle", pa.int64()), ("at", pa.int32()), ("before", pa.string()), ("after", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in pieces(batch.column(3)):
                scan = WordScan(data, offsets)
                found: list[list] = [[] for _ in range(end - begin)]
                for size in sizes:
                    place, hashes = scan.shingles(size)
                    hit = np.flatnonzero(_in_map(hashes, packed.value))
                    text = np.searchsorted(scan.first, place[hit], "right") - 1
                    for at, shingle, t in zip(place[hit].tolist(), hashes[hit].view(np.int64).tolist(), text.tolist()):
                        first, last = int(scan.first[t]), int(scan.first[t + 1])
                        near = scan.join(max(first, at - window_words + 1), min(last, at + window_words))
                        own = min(at - first, window_words - 1)
                        found[t].append({"shingle": shingle, "at": at - first,
                                         "before": b"".join(b" " + w for w in near[:own]).decode("utf-8", "replace"),
                                         "after": b"".join(w + b" " for w in near[own:]).decode("utf-8", "replace")})
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i)[begin:end] for i in range(3)), pa.array(scan.counts.astype(np.int64)),
                     pa.array(found, pa.list_(kind))], names=[*KEYS, "doc_id", "n_words", "found"])
    return run


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                      shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How many words of each document stand in passages of benchmark items.

    Words are compared in lower case (A-Z) without punctuation. An item is
    searched by every run of ``window_words`` words, a shorter one as a whole.
    Returns one row per document: key and twin (see ``row_keys``), doc_id, n_words,
    n_hit (words inside any occurrence of a window) and items (ids of the items
    found, sorted as text; an item without an id is found but not listed).

    Null and empty texts have no words and match nothing. Repeated documents
    each get their row, repeated items count once. Other columns are ignored.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").alias("text"))
    windows = cut_lineage(items.mapInArrow(_windows(window_words, shingle_words), WINDOWS).distinct())
    sizes = sorted({min(shingle_words, row["size"]) for row in windows.select("size").distinct().collect()})
    texts = docs.select(*row_keys(id_col, text_col), F.col(id_col).cast("long").alias("doc_id"),
                        F.col(text_col).alias("text"))

    known = spark.sparkContext.broadcast(bit_map(windows))
    frequency = (texts.select("text").mapInArrow(_count(known, sizes), "shingle long, n long")
                 .groupBy("shingle").agg(F.sum("n").alias("n")))
    # A shingle that no document has cannot lead to a match, and neither can its windows.
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "place")).alias("rarest")
    prefixes = cut_lineage(windows.join(frequency, "shingle", "left").groupBy("item_id", "size", "window").agg(rarest)
                           .filter("rarest.n > 0").select("item_id", "size", "window", "rarest.shingle", "rarest.place"))

    chosen = spark.sparkContext.broadcast(bit_map(prefixes))
    scanned = cut_lineage(texts.mapInArrow(
        _candidates(chosen, sizes, window_words),
        "key long, twin long, doc_id long, n_words long, found array<struct<shingle:long,at:int,before:string,after:string>>"))
    hits = (scanned.select(*KEYS, "n_words", F.inline("found")).join(_sides(prefixes), "shingle")
            .filter("at >= place and at - place + size <= n_words")
            .filter(F.endswith("before", "head") & F.startswith("after", "tail"))
            .select(*KEYS, "item_id", (F.col("at") - F.col("place")).alias("start"), (F.col("at") - F.col("place") + F.col("size")).alias("end")))
    # Words that a passage adds to those of the passages that start before it.
    earlier = Window.partitionBy(*KEYS).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    overlap = (hits.withColumn("added", F.greatest(F.col("end") - reached, F.lit(0))).groupBy(*KEYS)
               .agg(F.sum("added").alias("n_hit"), F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    return scanned.drop("found").join(overlap, KEYS, "left").select(
        *KEYS, "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def _sides(prefixes: DataFrame) -> DataFrame:
    """Split each window's words at its joined shingle, spaced like a document's."""
    found = F.split("window", " ")
    head = F.transform(F.slice(found, F.lit(1), F.col("place")), lambda w: F.concat(F.lit(" "), w))
    tail = F.transform(F.slice(found, F.col("place") + 1, F.col("size")), lambda w: F.concat(w, F.lit(" ")))
    return prefixes.select("item_id", "size", "shingle", "place", F.array_join(head, "").alias("head"), F.array_join(tail, "").alias("tail"))
