"""Find licence notices in documents and name their families.

A paragraph is a line of text. Its sentences are classified by a softmax
regression on hashed words and word pairs, whose classes are the licence
families, notices of no known family, and text that is no notice. The model is
fitted on usual wordings of notices, on short forms made from licence names, and
on sentences that sound alike. How sure it has to be is calibrated on sentences
of the last kind that training did not see.

A predicted family counts only if a template confirms it: the sentence holds one
of the family's names, or enough word pairs of one of its wordings. A notice with
no confirmed family is reported as unknown.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.llm.decontamination import WordScan
from demandlens.llm.licence_texts import MENTIONS, NAMES, NOTICES, OTHER, PAIRS, PHRASES, UNNAMED, VERSIONS
from demandlens.llm.textscan import pieces
from demandlens.llm.training import logistic_regression
from demandlens.llm.workers import prepare_workers

FEATURES = 1 << 16
# Words of a sentence that are classified together; a longer one is read in overlapping parts.
PART_WORDS = 16
# Copies of each wording with words left out, and notices made of two names.
VARIANTS = 12
DOUBLE_NOTICES = 1000
# Share of other sentences that may be taken for a notice before templates are compared.
MISTAKEN = 0.01
# Least probability of a family beside others in one notice.
BESIDE = 0.1
# Word pairs shared with a wording, as a part of the shorter of the two.
CONFIRMED = 0.6
NO_NOTICE, UNKNOWN = 0, 1
CLASSES = ["", "unknown", *NOTICES]
# Words after "under" among which a name has to stand.
NAME_WORDS = 5
LICENCE = re.compile(rb"licen[sc]e|spdx", re.IGNORECASE)
# Words that stand beside a name that makes up a whole notice.
BESIDE_NAME = re.compile(rb"the|and|or|both|either|later|only|version|clause|v?\d+")
# A name alone needs its capitals: "mit" and "Boost" are also common words.
SPELLED_AS_NAME = re.compile(rb"[A-Z]{2}|[A-Z].*\d")


class LicenceModel(NamedTuple):
    weights: np.ndarray  # classes by features
    bias: np.ndarray
    least: float  # probability from which a sentence is a notice


def scan_texts(texts: list[str]) -> WordScan:
    raw = [t.encode() for t in texts]
    return WordScan(np.frombuffer(b"".join(raw), np.uint8), np.r_[0, np.cumsum([len(t) for t in raw])])


def features(scan: WordScan) -> list[tuple[np.ndarray, np.ndarray]]:
    """First word and feature of each word and of each pair of words."""
    return [(place, (hashes >> np.uint64(48)).astype(np.int64)) for place, hashes in map(scan.shingles, (1, 2))]


def parts(scan: WordScan) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sentence, first word and end of the parts of all sentences that have words."""
    many = np.maximum(-(-scan.counts // (PART_WORDS // 2)) - 1, scan.counts > 0)
    sentence = np.repeat(np.arange(len(many)), many)
    part = np.arange(len(sentence)) - np.repeat(np.cumsum(many) - many, many)
    first = scan.first[sentence] + part * (PART_WORDS // 2)
    return sentence, first, np.minimum(first + PART_WORDS, scan.first[sentence + 1])


def probabilities(scan: WordScan, first: np.ndarray, end: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Probability of each class for each stretch of words."""
    found, scores = features(scan), np.empty((len(first), len(bias)))
    borders = np.stack([first, end], 1).ravel()
    for c, own in enumerate(weights):
        by_word = np.zeros(len(scan.starts) + 1, np.float32)
        for place, feature in found:
            by_word[place] += own[feature]
        scores[:, c] = np.add.reduceat(by_word, borders)[::2] if len(first) else 0
    scores = scores / np.sqrt(np.maximum(2 * (end - first) - 1, 1))[:, None] + bias
    scores = np.exp(scores - scores.max(1, keepdims=True))
    return scores / scores.sum(1, keepdims=True)


@cache
def templates() -> tuple[dict[tuple[bytes, ...], str], dict[str, list[set]]]:
    """Families by the words of their names, and word pairs of each family's wordings."""
    names = [(name, family) for family, own in NAMES.items() for name in own]
    scan = scan_texts([name for name, _ in names])
    named = {tuple(scan.join(scan.first[i], scan.first[i + 1])): family for i, (_, family) in enumerate(names)}
    wordings = {}
    for family, texts in NOTICES.items():
        scan = scan_texts(texts)
        wordings[family] = [pairs_of(scan.join(scan.first[i], scan.first[i + 1])) for i in range(len(texts))]
    return named, wordings


def pairs_of(words: list[bytes]) -> set[tuple[bytes, bytes]]:
    return set(zip(words, words[1:]))


def families_named(words: list[bytes]) -> list[str]:
    """Families whose names stand among the words, in their order; of names within
    names the longest counts."""
    named, found, at = templates()[0], [], 0
    longest = max(map(len, named))
    while at < len(words):
        size = next((n for n in range(min(longest, len(words) - at), 0, -1) if tuple(words[at:at + n]) in named), 0)
        if size:
            found.append(named[tuple(words[at:at + size])])
        at += max(size, 1)
    return list(dict.fromkeys(found))


def names_alone(words: list[bytes], whole: bool) -> bool:
    """Whether names make up all words of a paragraph, or follow the first "under"."""
    if b"under" in words:
        words = words[words.index(b"under") + 1:]
        return bool(families_named(words[:NAME_WORDS]))
    in_names = {word for name in templates()[0] for word in name}
    return whole and all(word in in_names or BESIDE_NAME.fullmatch(word) for word in words)


def likeness(words: list[bytes], family: str) -> float:
    """Best share of word pairs in common with one of the family's wordings."""
    own = pairs_of(words)
    return max((len(own & pairs) / max(1, min(len(own), len(pairs))) for pairs in templates()[1].get(family, [])), default=0.0)


def training_texts(rng: np.random.Generator) -> tuple[list[str], np.ndarray]:
    """Notices and other sentences with the share of each class in them."""
    texts, shares = [], []

    def add(text: str, *classes: str) -> None:
        texts.append(text)
        shares.append(sum(np.eye(len(CLASSES))[CLASSES.index(c)] for c in classes) / len(classes))

    def with_words_left_out(text: str, part: float) -> str:
        words = np.array(text.split(), object)
        return " ".join(words[rng.random(len(words)) >= part])

    def name_of(family: str) -> str:
        return rng.choice(NAMES[family]) + rng.choice(VERSIONS)

    families = list(NAMES)
    for family, names in NAMES.items():
        for name in names:
            for phrase in PHRASES:
                add(phrase.format(name + rng.choice(VERSIONS)), family)
        for mention in MENTIONS:
            add(mention.format(names[0]), "")
    for _ in range(DOUBLE_NOTICES):
        one, other = rng.choice(families, 2, replace=False)
        add(rng.choice(PHRASES).format(rng.choice(PAIRS).format(name_of(one), name_of(other))), one, other)
    for _ in range(20):
        for phrase in PHRASES[3:]:
            invented = "".join(rng.choice(list("abcdefghijklmnoprstuvwz"), rng.integers(3, 10)))
            add(phrase.format(invented + rng.choice(VERSIONS)), "unknown")
    for i in range(VARIANTS):
        for kind, own in [*NOTICES.items(), ("unknown", UNNAMED), *[("", OTHER)] * 4]:
            for text in own:
                add(with_words_left_out(text, 0.1 * (i % 3)), kind)
    return texts, np.array(shares)


@cache
def train() -> LicenceModel:
    """Fit the classifier; it depends on the wordings alone, so once a session."""
    rng = np.random.default_rng(7)
    texts, shares = training_texts(rng)
    scan = scan_texts(texts)
    found = features(scan)
    row = np.searchsorted(scan.first, np.concatenate([place for place, _ in found]), "right") - 1
    used, feature = np.unique(np.concatenate([f for _, f in found]), return_inverse=True)
    # Every sixth sentence that is no notice is kept from training, to set the threshold.
    numbers = {text: i for i, text in enumerate(OTHER)}
    seen = np.array([numbers.get(text, 1) % 6 != 0 for text in texts])
    inside, rows = seen[row], np.cumsum(seen) - 1
    scale = 1 / np.sqrt(np.maximum(2 * scan.counts - 1, 1))
    own, bias = logistic_regression(rows[row[inside]], feature[inside], scale[row[inside]], shares[seen], len(used), ridge=1e-5, steps=150)
    weights = np.zeros((len(CLASSES), FEATURES), np.float32)
    weights[:, used] = own.T
    mistaken = 1 - probabilities(scan, scan.first[:-1][~seen], scan.first[1:][~seen], weights, bias)[:, NO_NOTICE]
    return LicenceModel(weights, bias, float(np.clip(np.quantile(mistaken, 1 - MISTAKEN), 0.5, 0.9)))


def confirmed(words: list[bytes], raw: bytes, sure: np.ndarray, whole: bool = True) -> list[int]:
    """Classes that a predicted notice is of: families that it names, or else the
    likeliest one whose wording it has. A name alone has to be the whole paragraph."""
    says_licence = LICENCE.search(raw)
    likely = [c for c in range(UNKNOWN + 1, len(CLASSES)) if sure[c] >= BESIDE]
    named = [c for c in map(CLASSES.index, families_named(words)) if c in likely]
    if named and not says_licence and not (SPELLED_AS_NAME.search(raw) and names_alone(words, whole)):
        return []
    worded = [c for c in likely if len(words) > 4 and likeness(words, CLASSES[c]) >= CONFIRMED]
    return named or ([max(worded, key=lambda c: sure[c])] if worded else [UNKNOWN] if says_licence else [])


def sentence_borders(data: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Borders of lines, and of sentences within them."""
    stop = np.isin(data[:-1], np.frombuffer(b".!?", np.uint8)) & np.isin(data[1:], np.frombuffer(b" \t", np.uint8))
    return np.union1d(lines, np.flatnonzero(stop) + 1)


def _find(model):
    kind = pa.list_(pa.struct([("family", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias, least = model.value
        for batch in batches:
            for begin, end, data, offsets in pieces(batch.column(1)):
                lines = np.unique(np.r_[offsets, np.flatnonzero(data == 10) + 1])
                borders = sentence_borders(data, lines)
                scan = WordScan(data, borders)
                sentence, first, stop = parts(scan)
                sure = probabilities(scan, first, stop, weights, bias)
                notices: dict[int, dict[int, float]] = {}
                for i in np.flatnonzero(1 - sure[:, NO_NOTICE] >= least).tolist():
                    raw = data[scan.starts[first[i]]:scan.ends[stop[i] - 1]].tobytes()
                    line = int(np.searchsorted(lines, borders[sentence[i]], "right")) - 1
                    whole = borders[sentence[i]] == lines[line] and borders[sentence[i] + 1] == lines[line + 1]
                    for c in confirmed(scan.join(first[i], stop[i]), raw, sure[i], whole):
                        known = notices.setdefault(line, {})
                        known[c] = max(known.get(c, 0.0), float(sure[i, c]))
                found: list[list] = [[] for _ in range(end - begin)]
                for line, classes in sorted(notices.items()):
                    text = int(np.searchsorted(offsets, lines[line], "right")) - 1
                    place = {"start": int(lines[line] - offsets[text]), "end": int(lines[line + 1] - offsets[text])}
                    found[text] += [{"family": CLASSES[c], **place, "probability": p} for c, p in classes.items()
                                    if c != UNKNOWN or len(classes) == 1]
                yield pa.RecordBatch.from_arrays([batch.column(0)[begin:end], pa.array(found, kind)], names=["doc_id", "notices"])
    return run


def licence_notices(docs: DataFrame, model: LicenceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices of every document: doc_id and notices, an array of
    family, start and end (bytes of the paragraph) and probability, the
    classifier's for that family. A paragraph that names several families has
    an entry for each; one that states a licence of no
    known family has the family unknown.

    Null, empty and notice-free texts have an empty array. Repeated rows are
    kept, a null id is carried, other columns are ignored.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(_find(docs.sparkSession.sparkContext.broadcast(model)),
                            "doc_id long, notices array<struct<family:string,start:int,end:int,probability:double>>")
