"""Plain versions of the corpus operators: slow, direct and easy to check.
Each takes lists of rows and returns what the operator should."""

import base64
import hashlib
import re
import zlib
from collections import Counter

import numpy as np


def repeats_removed(texts, length):
    """Per text: removed ranges and the remaining bytes."""
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[p:p + length] for t in raw for p in range(len(t) - length + 1))
    out = []
    for t in raw:
        gone = np.zeros(len(t), bool)
        for p in range(len(t) - length + 1):
            if seen[t[p:p + length]] > 1:
                gone[p:p + length] = True
        edges = np.flatnonzero(np.diff(np.r_[False, gone, False]))
        out.append(([tuple(e) for e in edges.reshape(-1, 2).tolist()], np.frombuffer(t, np.uint8)[~gone].tobytes()))
    return out


def simhash(text, size, seed=42):
    from xxhash import xxh64_intdigest
    words = [w for w in re.split(rb"[\x20\x09-\x0D]+", (text or "").encode().lower()) if w]
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxh64_intdigest(s, seed) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, max_bits):
    """Smallest id reachable over links of at most ``max_bits`` bits."""
    ids = sorted(prints)
    values = np.array([prints[i] for i in ids], np.uint64)
    label = np.arange(len(ids))
    changed = True
    while changed:
        changed = False
        for k in range(len(ids)):
            near = np.flatnonzero(np.bitwise_count(values ^ values[k]) <= max_bits)
            least = label[near].min()
            if (label[near] != least).any():
                label[near] = least
                changed = True
    return {i: ids[label[k]] for k, i in enumerate(ids)}


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def benchmark_hits(texts, items, size=13):
    """Per text: number of words, words hit, and the ids of items found."""
    windows = {}
    for item_id, text in items:
        words = lowered_words(text)
        for i in range(max(1, len(words) - size + 1) if words else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(item_id)
    out = []
    for text in texts:
        words, found = lowered_words(text), set()
        hit = [False] * len(words)
        for length in {len(w) for w in windows}:
            for i in range(len(words) - length + 1):
                if (ids := windows.get(tuple(words[i:i + length]))):
                    found |= ids
                    hit[i:i + length] = [True] * length
        out.append((len(words), sum(hit), sorted(str(i) for i in found if i is not None)))
    return out


def pages_archived(rows, least_bytes=0):
    """Per (page_id, html): size, digest, record type and first copy."""
    payloads = [(i, (h or "").encode()) for i, h in rows]
    first = {}
    for i, p in payloads:
        if i is not None:
            first[p] = min(i, first.get(p, i))
    out = []
    for i, p in payloads:
        refers = first.get(p, i) if len(p) >= least_bytes and first.get(p, i) != i else None
        out.append((i, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), "revisit" if refers is not None else "response", refers))
    return out


def pieces_of(ids, capacity):
    """(piece, start, length, crc) of one document's token ids."""
    values = np.array(ids, "<u4")
    return [(i // capacity, i, len(values[i:i + capacity]), zlib.crc32(values[i:i + capacity].tobytes()))
            for i in range(0, len(values), capacity)]


def maximal_conversations(turns):
    """Ids of conversations that no longer one begins with; of equal ones the smallest."""
    held = {}
    for conv, turn, role, text in sorted(set(turns), key=lambda t: tuple(map(str, t[:1])) + (t[1],) + tuple(x or "" for x in t[2:])):
        held.setdefault(conv, []).append((turn, role or "", text or ""))
    kept = set()
    for conv, own in held.items():
        others = [(c, o) for c, o in held.items() if c != conv and o[:len(own)] == own]
        if all(len(o) == len(own) and c > conv for c, o in others):
            kept.add(conv)
    return kept
