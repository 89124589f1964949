"""Token ids of texts by a SentencePiece vocabulary of merges, and back.

A text begins as single characters. An agenda holds every pair of neighbouring
symbols that is a piece of the vocabulary, best score first and leftmost first
among equals; the top pair is merged and its new neighbours join the agenda,
until none is left. Characters that are no piece become one piece per byte.
No piece crosses the start of a word, so each distinct word is merged once and
its ids are reused. The agendas of many short words are the rows of one array,
and each step takes the top of every row; a long word has a heap. Every Arrow
batch checks its new words against the ``sentencepiece`` library.
"""

from __future__ import annotations

import bisect
import codecs
import functools
import heapq
import itertools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandlens.llm.workers import prepare_workers

# Begins every word in place of the blank before it.
BLANK = "▁"
# Words whose ids a task keeps before it forgets them all.
KNOWN_WORDS = 400_000
# Longest word whose agenda is a row of an array, and rows of such an array.
SHORT_WORD = 40
WORDS_TOGETHER = 20_000
# Text bytes encoded at once; a longer text is encoded alone.
TOGETHER_BYTES = 2 << 20

codecs.register_error("each-byte", lambda error: ("�", error.start + 1))


def merge(word: str, ranks: dict[str, int]) -> list[str]:
    """Symbols that are left of a word once no neighbouring two form a piece.

    ``ranks`` orders the pieces, the best score being 0. An entry of the agenda
    is out of date if a symbol of its pair has been merged since.
    """
    symbols, end = list(word), len(word)
    before, after = list(range(-1, end - 1)), list(range(1, end + 1))
    agenda = []
    for i in range(end - 1):
        pair = symbols[i] + symbols[i + 1]
        if pair in ranks:
            agenda.append((ranks[pair], i, pair))
    heapq.heapify(agenda)
    while agenda:
        _, i, pair = heapq.heappop(agenda)
        j = after[i]
        if not symbols[i] or j == end or len(symbols[i]) + len(symbols[j]) != len(pair):
            continue
        symbols[i], symbols[j] = pair, ""
        j = after[i] = after[j]
        if j < end:
            before[j] = i
            longer = pair + symbols[j]
            if longer in ranks:
                heapq.heappush(agenda, (ranks[longer], i, longer))
        j = before[i]
        if j >= 0:
            longer = symbols[j] + pair
            if longer in ranks:
                heapq.heappush(agenda, (ranks[longer], j, longer))
    return [s for s in symbols if s]


class PieceCodec:
    """Encodes and decodes batches of texts with one vocabulary."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        self.library = library = SentencePieceProcessor(model_proto=model)
        self.size = library.get_piece_size()
        every = range(self.size)
        pieces = [library.id_to_piece(i) for i in every]
        self.bytes = np.array([i for i in every if library.is_byte(i)], "<i4")
        if len(self.bytes) != 256 or any(library.is_unused(i) for i in every):
            raise ValueError("the vocabulary must have a piece for each byte and no unused pieces")
        ids = {pieces[i]: i for i in every if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))}
        order = {score: rank for rank, score in enumerate(sorted({library.get_score(i) for i in every}, reverse=True))}
        self.ranks = {piece: order[library.get_score(i)] for piece, i in ids.items()}
        # Symbols are numbered like their pieces; a character that is no piece follows by its code point.
        self.letters = np.arange(self.size, self.size + 0x110000)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.letters[ord(piece)] = i
        self.none = self.size + 0x110000
        self._number_pairs(ids)
        self.rank_of = np.full(self.size + 1, len(order))
        self.rank_of[list(ids.values())] = list(self.ranks.values())
        self.ids = ids
        # Words can be merged one by one if no piece goes on past a blank.
        apart = not any(re.search(f"[^{BLANK}]{BLANK}", piece) for piece in ids)
        self.words = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+" if apart else "(?s).+").findall
        self.prefixed = library.normalize("a") == BLANK + "a"
        surfaces = [b"" if library.is_control(i) else pieces[i].replace(BLANK, " ").encode() for i in every]
        surfaces[library.unk_id()] = " ⁇ ".encode()
        for byte, i in enumerate(self.bytes.tolist()):
            surfaces[i] = bytes([byte])
        self.surfaces = pa.array(surfaces, pa.binary())
        self.known: dict[str, bytes] = {}
        self.doubtful: set[str] = set()

    def _number_pairs(self, ids: dict[str, int]) -> None:
        """Sorted numbers of all pairs of symbols that form a piece, and that piece."""
        number = lambda part: ids.get(part, self.letters[ord(part)] if len(part) == 1 else None)
        pairs = {}
        for piece, i in ids.items():
            for cut in range(1, len(piece)):
                left, right = number(piece[:cut]), number(piece[cut:])
                if left is not None and right is not None:
                    pairs[int(left) * (self.none + 1) + int(right)] = i
        self.pairs = np.array(sorted(pairs), np.int64)
        self.pair_piece = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Piece that each pair of symbols forms, or -1."""
        numbers = left * (self.none + 1) + right
        at = np.minimum(np.searchsorted(self.pairs, numbers), len(self.pairs) - 1)
        return np.where(self.pairs[at] == numbers, self.pair_piece[at], -1)

    def _merge_short(self, words: list[str]) -> np.ndarray:
        """Symbols left of each word, a row each, filled up with ``none``."""
        lengths = np.array([len(w) for w in words])
        width = int(lengths.max()) + 1
        symbols = np.full((len(words), width), self.none, np.int64)
        symbols[np.arange(width) < lengths[:, None]] = self.letters[np.frombuffer("".join(words).encode("utf-32-le"), "<u4")]
        joined, left = self._joined(symbols[:, :-1], symbols[:, 1:]), np.arange(len(words))
        done, column = symbols.copy(), np.arange(width)
        while len(left):
            agenda = self.rank_of[joined]
            top = agenda.argmin(1)
            live = agenda[np.arange(len(left)), top] < self.rank_of[-1]
            done[left[~live]] = symbols[~live]
            left, top, symbols, joined = left[live], top[live], symbols[live], joined[live]
            row, piece = np.arange(len(left)), joined[np.arange(len(left)), top]
            moved = np.minimum(column + (column > top[:, None]), width - 1)
            symbols = np.take_along_axis(symbols, moved, 1)
            symbols[row, top] = piece
            joined = np.take_along_axis(joined, np.minimum(moved[:, :-1], width - 2), 1)
            joined[row, top] = self._joined(piece, symbols[row, top + 1])
            inner = np.flatnonzero(top)
            joined[inner, top[inner] - 1] = self._joined(symbols[inner, top[inner] - 1], piece[inner])
        return done

    def encode(self, texts: list[str]) -> tuple[pa.ListArray, list[bool]]:
        """Ids of each text, and whether the library agrees on all its words."""
        split = [self.words(text) for text in self.library.normalize(texts)]
        if len(self.known) > KNOWN_WORDS:
            self.known, self.doubtful = {}, set()
        self._learn(set().union(*split).difference(self.known))
        ids = [b"".join(map(self.known.__getitem__, words)) for words in split]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        agrees = [not self.doubtful or self.doubtful.isdisjoint(words) for words in split]
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(ids), "<i4"))), agrees

    def _learn(self, new: set[str]) -> None:
        by_length = sorted(new, key=len)
        short = bisect.bisect_right(by_length, SHORT_WORD, key=len)
        for first in range(0, short, WORDS_TOGETHER):
            words = by_length[first:min(short, first + WORDS_TOGETHER)]
            symbols = self._merge_short(words)
            held = symbols < self.none
            ends = (4 * np.cumsum(held.sum(1))).tolist()
            ids = symbols[held].astype("<i4").tobytes()
            self.known.update(zip(words, [ids[a:b] for a, b in zip([0, *ends], ends)]))
            for i in np.flatnonzero((held & (symbols >= self.size)).any(1)).tolist():
                self.known[words[i]] = self._with_bytes(symbols[i][held[i]].tolist())
        for word in by_length[short:]:
            self.known[word] = self._with_bytes([self.ids.get(s, self.size + ord(s[0])) for s in merge(word, self.ranks)])
        self._check(by_length)

    def _with_bytes(self, symbols: list[int]) -> bytes:
        """Ids of symbols; a character that is no piece gives one for each byte."""
        ids = []
        for s in symbols:
            ids += [s] if s < self.size else self.bytes[list(chr(s - self.size).encode())].tolist()
        return np.array(ids, "<i4").tobytes()

    def _check(self, words: list[str]) -> None:
        """Note the words to which the library gives other ids."""
        # It puts a blank before each text itself, and a blank alone is no text to it.
        words = [w for w in words if not self.prefixed or (w[0] == BLANK and len(w) > 1)]
        found = self.library.encode([w[self.prefixed:] for w in words], num_threads=1)
        flat = np.fromiter(itertools.chain.from_iterable(found), "<i4")
        if flat.tobytes() != b"".join(map(self.known.__getitem__, words)):
            self.doubtful.update(w for w, ids in zip(words, found) if np.array(ids, "<i4").tobytes() != self.known[w])

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Text of each list of ids. Bytes that form no character become U+FFFD, one each."""
        surfaces = pa.ListArray.from_arrays(ids.offsets, self.surfaces.take(ids.values))
        texts = [joined.decode("utf-8", "each-byte") for joined in pc.binary_join(surfaces, b"").to_pylist()]
        blank = self.bytes[ord(" ")]  # is kept, unlike the one that begins a word
        firsts = (found[0] if len(found) else blank for found in (ids.slice(i, 1).flatten()[:1].to_numpy() for i in range(len(ids))))
        return [text[1:] if self.prefixed and text[:1] == " " and first != blank else text for text, first in zip(texts, firsts)]


@functools.lru_cache(maxsize=1)
def codec_of(model: bytes) -> PieceCodec:
    """The codec of a vocabulary; tasks of one worker share it and its known words."""
    return PieceCodec(model)


def _groups(texts: list[str]) -> Iterator[list[str]]:
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > TOGETHER_BYTES:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def encode_texts(docs: DataFrame, model_file: str | None = None, text_col: str = "text") -> DataFrame:
    """Add each text's token ids and what they decode to.

    Returns all columns of ``docs`` but the text, then ``piece_ids`` (array of
    int, without begin or end ids), ``decoded`` (string) and ``agrees``
    (whether the ``sentencepiece`` library gives each word of the text the same
    ids). A null or empty text has no ids and decodes to an empty one; repeated
    rows are encoded each on their own and an empty table gives no rows. Input
    columns with the names of added ones are left out.

    ``model_file`` is a merge vocabulary with byte pieces; it defaults to
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    prepare_workers(docs.sparkSession)
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        model = file.read()
    kept = [c for c in docs.columns if c not in (text_col, "piece_ids", "decoded", "agrees")]
    source = docs.select(*kept, F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias(text_col))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(model)
        for batch in batches:
            first = 0
            for texts in _groups(batch.column(len(kept)).to_pylist()):
                ids, agrees = codec.encode(texts)
                columns = batch.slice(first, len(texts)).columns[:len(kept)]
                yield pa.RecordBatch.from_arrays(
                    [*columns, ids, pa.array(codec.decode(ids)), pa.array(agrees)],
                    names=[*kept, "piece_ids", "decoded", "agrees"])
                first += len(texts)

    schema = T.StructType([*source.schema.fields[:-1], T.StructField("piece_ids", T.ArrayType(T.IntegerType())),
                           T.StructField("decoded", T.StringType()), T.StructField("agrees", T.BooleanType())])
    return source.mapInArrow(run, schema)
