"""Pack tokenized documents into fixed-length training sequences.

Packing is best-fit in a hierarchy. Each scan task tokenizes its documents
and packs their pieces best-fit. Sequences that are full or nearly full are
final. The others travel on as items of the size they have reached, are dealt
over fewer tasks, and are packed best-fit again, until one task has held them
all or a round with other neighbours saves none of them. Only numbers
(about 50 bytes a piece) travel; texts and token ids stay in the scan task.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.llm.textscan import PIECE_BYTES, pieces, running_hash, span_hash, word_table, words
from demandlens.llm.workers import prepare_workers
from demandlens.session import cut_lineage

SEQUENCE_TOKENS = 2048
# Free tokens up to which a sequence counts as nearly full.
SLACK_TOKENS = 8
# Items that one task packs at once.
ITEMS_PER_TASK = 500_000
# Words whose ids a task keeps before it begins to forget.
KNOWN_WORDS = 400_000
# Small letters that normalising leaves alone.
PLAIN_WORD = re.compile("[a-zß-öø-ÿ]+")
LETTERS, PUNCTUATION = np.zeros(256, bool), np.zeros(256, bool)
LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
PUNCTUATION[33:127] = ~LETTERS[33:127]
PUNCTUATION[39] = False

PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, used int"


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: bin and offset of each item, and how full each bin is.

    Open bins are kept by free space; the bits of one integer say which free
    spaces occur, so the tightest bin that fits is found without a search.
    """
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    free_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    occurring, used = 0, []
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = occurring >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            chosen = free_bins[free].pop()
            if not free_bins[free]:
                occurring ^= 1 << free
        else:
            free, chosen = capacity, len(used)
            used.append(0)
        bins[item], offsets[item] = chosen, used[chosen]
        used[chosen] += size
        if free > size:
            free_bins[free - size].append(chosen)
            occurring |= 1 << (free - size)
    return bins, offsets, np.array(used, np.int64)


class WordTokenizer:
    """Token ids of whole texts, word by word.

    For byte-level BPE tokenizers with word ends that lower-case texts, drop
    white space and split letters from punctuation. Each distinct word between
    blanks, line ends and punctuation is encoded once and its ids are reused
    (words are told apart by a 64-bit hash, and a bounded number is remembered).
    Plain words need no normalising, so many are encoded in one go and told
    apart by their last tokens.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        mark, vocabulary = parts["model"]["end_of_word_suffix"], parts["model"]["vocab"]
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for word, i in vocabulary.items() if word.endswith(mark)]] = True
        parts["normalizer"], parts["added_tokens"] = None, []
        parts["pre_tokenizer"] = {"type": "Sequence", "pretokenizers": [
            {"type": "WhitespaceSplit"},
            {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}
        self.plain = Tokenizer.from_str(json.dumps(parts))
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.starts, self.lengths, self.ids, self.size = [], [], [], 0

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Ids of each text, for texts laid end to end in UTF-8."""
        cased, data = data, word_table(b"")[data]
        starts, ends, first = split_words(data, offsets)
        hashes, at, word = np.unique(span_hash(running_hash(data), starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        new = np.array([h not in self.known for h in hashes.tolist()], bool)
        self._learn(hashes[new].tolist(), data, starts[at[new]], ends[at[new]])
        place = np.array([self.known[h] for h in hashes.tolist()], np.int64)[word]
        self.starts, self.lengths, self.ids = ([np.concatenate(x)] if x else [np.zeros(0, np.int64)] for x in (self.starts, self.lengths, self.ids))
        lengths = self.lengths[0][place]
        total = np.r_[0, np.cumsum(lengths)]
        flat = self.ids[0][np.repeat(self.starts[0][place] - total[:-1], lengths) + np.arange(total[-1])]
        out = np.split(flat, total[first[1:-1]])
        raw = cased.tobytes()
        # Special tokens depend on case and may join words: a text that may hold one is encoded as it is.
        for i in np.flatnonzero(np.diff(np.searchsorted(special_marks(data), offsets))).tolist():
            text = raw[offsets[i]:offsets[i + 1]].decode()
            out[i] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        return out

    def _learn(self, hashes: list[int], data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        raw = data.tobytes()
        words = [raw[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist())]
        plain = [i for i, word in enumerate(words) if PLAIN_WORD.fullmatch(word)]
        for part in (plain[at:at + 20_000] for at in range(0, len(plain), 20_000)):
            some = [words[i] for i in part]
            batch = self.plain.encode_batch_fast([" ".join(some[i:i + 10]) for i in range(0, len(some), 10)], add_special_tokens=False)
            ids = np.concatenate([np.array(found.ids, "<u4") for found in batch])
            self._keep([hashes[i] for i in part], ids, np.diff(np.r_[0, np.flatnonzero(self.ends[ids]) + 1]))
        rest = sorted({*range(len(words))}.difference(plain))
        found = [np.array(x.ids, "<u4") for x in self.tokenizer.encode_batch([words[i] for i in rest], add_special_tokens=False)]
        if found:
            self._keep([hashes[i] for i in rest], np.concatenate(found), np.array([len(x) for x in found]))

    def _keep(self, hashes: list[int], ids: np.ndarray, lengths: np.ndarray) -> None:
        self.known.update(zip(hashes, range(len(self.known), len(self.known) + len(hashes))))
        self.starts.append(self.size + np.cumsum(lengths) - lengths)
        self.lengths.append(lengths)
        self.ids.append(ids)
        self.size += len(ids)


def special_marks(data: np.ndarray) -> np.ndarray:
    """Places of ``<|``, with which special tokens begin."""
    return np.flatnonzero((data[:-1] == 60) & (data[1:] == 124)) if len(data) else np.zeros(0, np.int64)


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and each text's first word, cut at blanks, line ends, and
    where punctuation but an apostrophe follows an unaccented or Latin letter."""
    starts, ends, _ = words(np.where((data == 32) | (data == 10), 0, data).astype(np.uint8) | (data == 0), offsets)
    before, after = data[:-1], data[1:]
    letter = LETTERS[before]
    letter[1:] |= (data[:-2] == 0xC3) & (before[1:] >= 0x80) & (before[1:] != 0x97) & (before[1:] != 0xB7)
    inner = np.flatnonzero(letter & PUNCTUATION[after]) + 1
    inside = np.searchsorted(starts, inner, "right") - 1
    inner = inner[(inside >= 0) & (inner > starts[inside]) & (inner < ends[inside])] if len(starts) else inner[:0]
    starts, ends = np.sort(np.r_[starts, inner]), np.sort(np.r_[ends, inner])
    return starts, ends, np.searchsorted(starts, offsets)


def cut(doc_id, ids: bytes, capacity: int) -> list[tuple]:
    """Pieces (doc_id, piece, start, length, ids_crc32) of one document."""
    step = 4 * capacity
    return [(doc_id, i, i * capacity, min(step, len(ids) - at) // 4, zlib.crc32(ids[at:at + step]))
            for i, at in enumerate(range(0, len(ids), step))]


def _placed(columns: list, bins: np.ndarray, offsets: np.ndarray, used: np.ndarray, round_no: int) -> pa.RecordBatch:
    """Rows with sequence ids that no other task or round gives."""
    task = (round_no << 56) | (TaskContext.get().partitionId() << 28)
    return pa.RecordBatch.from_arrays(
        [*columns, pa.array(task + bins), pa.array(offsets), pa.array(used[bins].astype(np.int32))],
        names=[c.split()[0] for c in PLACED.split(", ")])


def _tokenize_and_pack(definition: str, end_id: int, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task for each core
        tokenizer, end = WordTokenizer(definition), np.array([end_id], "<u4").tobytes()
        rows: list[tuple] = []
        first_bin = 0

        def pack():
            nonlocal rows, first_bin
            ids, *numbers = zip(*rows)
            bins, offsets, used = best_fit(np.array(numbers[2], np.int64), capacity)
            columns = [pa.array(ids, pa.int64()), *(pa.array(c, t) for c, t in zip(numbers, (pa.int32(), *[pa.int64()] * 3)))]
            out = _placed(columns, bins + first_bin, offsets, np.concatenate([np.zeros(first_bin, np.int64), used]), 0)
            rows, first_bin = [], first_bin + len(used)
            return out

        for batch in batches:
            doc_ids, texts = batch.column(0), batch.column(1)
            for first, last, data, offsets in pieces(texts, 4 * PIECE_BYTES):
                for doc_id, ids in zip(doc_ids[first:last].to_pylist(), tokenizer.encode(data, offsets)):
                    rows += cut(doc_id, ids.astype("<u4").tobytes() + end, capacity)
                if len(rows) >= ITEMS_PER_TASK:
                    yield pack()
        if rows:
            yield pack()
    return run


def _merge(capacity: int, round_no: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        # A fixed order, so a repeated task places every piece alike.
        table = table.combine_chunks().sort_by([(c, "ascending") for c in ("sequence_id", "offset")])
        old, inside, used = (table[c].to_numpy() for c in ("sequence_id", "offset", "used"))
        _, first, item = np.unique(old, return_index=True, return_inverse=True)
        bins, offsets, filled = best_fit(used[first].astype(np.int64), capacity)
        columns = [table[c].combine_chunks() for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
        columns = [c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in columns]
        yield _placed(columns, bins[item], offsets[item] + inside, filled, round_no)
    return run


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, end_id: int = 0,
                   capacity: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document, whole, in sequences of at most ``capacity`` tokens.

    A document is its token ids followed by ``end_id``. Only a document longer
    than a sequence is cut, into pieces of ``capacity`` tokens and a rest.
    Returns one row per piece: doc_id, piece (from 0), start (tokens of the
    document before it), length, ids_crc32 (of its little-endian unsigned
    32-bit ids), sequence_id and offset (its place there, without gaps).

    A null or empty text is the end token alone. Repeated rows are packed each
    on their own, a null id is carried as null, other columns are ignored, and
    an empty table gives no rows. ``tokenizer_file`` is a ``tokenizers`` file
    whose ids do not depend on white space; it defaults to
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    placed = cut_lineage(source.mapInArrow(_tokenize_and_pack(definition, end_id, capacity), PLACED))
    final, round_no, before = [], 0, None
    while True:
        full = F.col("used") >= capacity - SLACK_TOKENS
        open_ones = placed.filter(~full)
        items = open_ones.filter("offset = 0").count()
        tasks = -(-items // ITEMS_PER_TASK)
        merged_all = round_no and before == 1
        if items < 2 or merged_all or (round_no > 1 and items == carried):
            final.append(placed)
            break
        final.append(placed.filter(full))
        round_no, before, carried = round_no + 1, tasks, items
        placed = cut_lineage(open_ones.repartition(tasks, "sequence_id", F.lit(round_no)).mapInArrow(_merge(capacity, round_no), PLACED))
    result = final[0]
    for part in final[1:]:
        result = result.unionByName(part)
    return result.drop("used")
