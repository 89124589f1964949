"""Audit how the wording of sources differs within a language.

Counts of terms by group (a source in a language) form a large matrix with
mostly empty cells. Its columns are dealt into blocks, and each block becomes a
quadtree: a quadrant without counts is a leaf, any other one has four quadrants
until they are small. Two groups are compared by going down the tree along both
their rows at once. Where a quadrant is empty for both, all its terms cost the
same, so they are only counted and priced together at the end.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlens.llm.workers import prepare_workers
from demandlens.session import cut_lineage

LEAST_DOCUMENTS = 3
# Terms reported per group.
TOP_TERMS = 200
# Rows and columns of the smallest quadrants.
LEAF = 8
# Cells of the matrix in one block, about, and groups whose rows one task compares.
BLOCK_CELLS = 200_000
STRIP_GROUPS = 1024
# Term counts that a task gathers before it hands them on.
COUNTS_TOGETHER = 400_000
# Letters in lower case (A-Z only) and characters beyond ASCII make terms; all else is a blank.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

COUNTED = "lang string, source string, term string, count long, documents long"
COMPARED = "lang string, a int, b int, priced long, terms long"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[tuple, Counter] = {}
    documents: dict[tuple, Counter] = {}
    held = 0

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), own in counts.items():
            terms = list(own)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(pa.scalar(lang, pa.string()), len(terms)), pa.repeat(pa.scalar(source, pa.string()), len(terms)),
                 pa.array(terms, pa.binary()).cast(pa.string()), pa.array(own.values(), pa.int64()),
                 pa.array(map(documents[lang, source].__getitem__, terms), pa.int64())],
                names=[c.split()[0] for c in COUNTED.split(", ")])

    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            words = Counter(text.translate(TERM_BYTES).split())
            own = counts.setdefault((lang, source), Counter())
            held -= len(own)
            own.update(words)
            held += len(own)
            documents.setdefault((lang, source), Counter()).update(words.keys())
        if held > COUNTS_TOGETHER:
            yield from rows()
            counts, documents, held = {}, {}, 0
    yield from rows()


def share(count: Column, total: Column) -> Column:
    """1 + floor(10**9 * count / total), exact for totals up to 9 * 10**15."""
    whole, rest = F.lit(0).cast("long"), count
    for _ in range(3):
        whole, rest = whole * 1000 + F.call_function("div", rest * 1000, total), (rest * 1000) % total
    return whole + 1


def price(p: Column, q: Column) -> Column:
    """floor((p - q)**2 / q)."""
    return F.call_function("div", (p - q) * (p - q), q)


class Quadtrees:
    """Quadtrees over some rows of a block, each over as many columns as there
    are rows: which quadrants hold counts, level by level, and the shares within
    the smallest ones. ``unseen`` has each row's share of a term without a count."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, shares: np.ndarray, unseen: np.ndarray, width: int, depth: int):
        across = 1 << depth
        self.unseen = np.ones(LEAF << depth, np.int64)
        self.unseen[:len(unseen)] = unseen
        tree, column = np.divmod(columns, LEAF << depth)
        held, at = np.unique((tree * across + rows // LEAF) * across + column // LEAF, return_inverse=True)
        self.leaves = self._empty(held // across % across)
        self.leaves[at, rows % LEAF, column % LEAF] = shares
        self.leaf_at = np.full((-(-width // (LEAF << depth)), across, across), -1)
        self.leaf_at.flat[held] = np.arange(len(held))
        self.levels = [self.leaf_at >= 0]
        for _ in range(depth):
            finer = self.levels[0]
            self.levels.insert(0, finer[:, ::2, ::2] | finer[:, 1::2, ::2] | finer[:, ::2, 1::2] | finer[:, 1::2, 1::2])

    def _empty(self, rows: np.ndarray) -> np.ndarray:
        return np.repeat(self.unseen[rows[:, None] * LEAF + np.arange(LEAF)][:, :, None], LEAF, 2)

    def shares(self, tree: np.ndarray, row: np.ndarray, column: np.ndarray) -> np.ndarray:
        """Shares in the smallest quadrants at these places, also in empty ones."""
        at, found = self.leaf_at[tree, row, column], self._empty(row)
        found[at >= 0] = self.leaves[at[at >= 0]]
        return found


def compare(one: Quadtrees, other: Quadtrees, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``one`` with each of ``other``: the summed price of the
    terms in quadrants that are not empty for both, and how many those are."""
    side, cell = len(one.unseen), np.arange(LEAF)
    prices, terms = np.zeros((side, side), np.int64), np.zeros((side // LEAF, side // LEAF), np.int64)
    tree = np.arange(len(one.leaf_at))
    a = b = c = np.zeros(len(tree), np.int64)
    halves = np.indices((2, 2, 2)).reshape(3, -1)
    for level, (mine, others) in enumerate(zip(one.levels, other.levels)):
        if level:  # the four quadrants of each, with those of the other in the same columns
            tree = np.repeat(tree, 8)
            a, b, c = ((2 * x[:, None] + half).ravel() for x, half in zip((a, b, c), halves))
        held = mine[tree, a, c] | others[tree, b, c]
        tree, a, b, c = tree[held], a[held], b[held], c[held]
    first = tree * side + c * LEAF
    np.add.at(terms, (a, b), np.clip(width - first, 0, LEAF))
    for at in range(0, len(a), 2000):
        t, x, y, z, begin = (v[at:at + 2000] for v in (tree, a, b, c, first))
        p, q = one.shares(t, x, z)[:, :, None, :], other.shares(t, y, z)[:, None, :, :]
        cost = np.where((begin[:, None] + cell < width)[:, None, None, :], (p - q) ** 2 // q, 0).sum(3)
        np.add.at(prices, (x[:, None, None] * LEAF + cell[:, None], y[:, None, None] * LEAF + cell), cost)
    return prices, np.repeat(np.repeat(terms, LEAF, 0), LEAF, 1)


def _compare_block(strip_groups: int, key: tuple, cells: pa.Table) -> pa.Table:
    """Prices of all pairs between two strips of groups over one block of terms.

    Cells are (row, unseen, term, share); each group also has one without a term.
    """
    lang, _, *strips = (part.as_py() for part in key)
    row, unseen = cells["row"].to_numpy(), cells["unseen"].to_numpy()
    counted = cells["term"].is_valid().to_numpy()
    _, term = np.unique(cells["term"].drop_null().to_numpy(), return_inverse=True)
    width = int(term.max(initial=-1)) + 1
    # Terms that the same groups use stand together, which leaves more quadrants empty.
    users, first_user = np.bincount(term, minlength=width), np.full(width, row.max())
    np.minimum.at(first_user, term, row[counted])
    place = np.empty(width, np.int64)
    place[np.lexsort((first_user, -users))] = np.arange(width)
    column, shares = place[term], cells["share"].drop_null().to_numpy()
    groups = {strip: np.unique(row[row // strip_groups == strip]) for strip in strips}
    depth = (-(-max(map(len, groups.values())) // LEAF) - 1).bit_length()
    trees = {}
    for strip, held in groups.items():
        own = row // strip_groups == strip
        alone, some = own & ~counted, own[counted]
        smallest = np.empty(len(held), np.int64)
        smallest[np.searchsorted(held, row[alone])] = unseen[alone]
        trees[strip] = Quadtrees(np.searchsorted(held, row[own & counted]), column[some], shares[some], smallest, width, depth)
    found = []
    for a, b in {tuple(strips), tuple(reversed(strips))}:
        prices, terms = compare(trees[a], trees[b], width)
        x, y = (v.ravel() for v in np.indices((len(groups[a]), len(groups[b]))))
        found.append((groups[a][x], groups[b][y], prices[x, y], terms[x, y]))
    a, b, prices, terms = (np.concatenate(part) for part in zip(*found))
    return pa.table({"lang": pa.repeat(pa.scalar(lang, pa.string()), len(a)), "a": a, "b": b, "priced": prices, "terms": terms})


def source_divergence(docs: DataFrame, top_terms: int = TOP_TERMS, least_documents: int = LEAST_DOCUMENTS,
                      block_cells: int = BLOCK_CELLS, strip_groups: int = STRIP_GROUPS) -> DataFrame:
    """How much the wording of each source differs from the others of its language.

    ``docs`` has text, lang and source, null being read as empty. A term is a
    run of letters (A-Z in lower case) and characters beyond ASCII; a language
    keeps those in at least ``least_documents`` of its documents. With p and q
    the smoothed shares of a term in billionths, floor((p - q)**2 / q) is what
    the term adds to a difference. Returns for each source of a language:

    * part ``pair``: each other source (item) and the sum over all kept terms;
    * part ``term``: the ``top_terms`` terms that it uses more than the language
      as a whole, with what each adds.

    A task compares two strips of ``strip_groups`` sources over a block of about
    ``block_cells`` counts. Columns are lang, source, part, item, value and rank
    (from 1, by value and then item). Sources without terms are compared too, repeated rows count each,
    other columns are ignored, and an empty table gives no rows.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = texts.select("lang", "source", F.col("text").cast("binary")).mapInArrow(_count_terms, COUNTED)
    # Dealt by term once: the counts per group and the documents per language both follow that.
    cells = counted.repartition("lang", "term").groupBy("lang", "source", "term").agg(
        F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    # The term comes first, as sorting compares most rows by their first column alone.
    of_term = Window.partitionBy("term", "lang")
    cells = cut_lineage(cells.select("lang", "source", "term", "count", F.sum("count").over(of_term).alias("lang_count"),
                                     F.sum("documents").over(of_term).alias("documents"))
                        .filter(F.col("documents") >= least_documents).drop("documents"))

    sums = cells.groupBy("lang", "source").agg(F.sum("count").alias("total"), F.count("*").alias("cells"))
    langs = cells.groupBy("lang", "term").agg(F.first("lang_count").alias("n")).groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    in_lang = Window.partitionBy("lang")
    groups = (texts.select("lang", "source").distinct().join(sums, ["lang", "source"], "left").join(langs, "lang", "left")
              .fillna(0, ["total", "cells", "terms", "lang_total"])
              .withColumn("row", F.row_number().over(in_lang.orderBy("source")) - 1)
              .withColumn("groups", F.count("*").over(in_lang))
              .withColumn("blocks", F.ceil(F.sum("cells").over(in_lang) / F.greatest(F.lit(block_cells), F.col("groups") * F.col("groups"))).cast("int"))
              .withColumn("size", F.col("total") + F.col("terms")))
    groups = cut_lineage(groups.withColumn("unseen", F.when(F.col("terms") > 0, share(F.lit(1), F.col("size"))).otherwise(1)))

    known = cells.join(groups, ["lang", "source"]).withColumn("share", share(F.col("count") + 1, F.col("size")))
    return _pairs(known, groups, strip_groups).unionByName(_terms(known, top_terms))


def _pairs(known: DataFrame, groups: DataFrame, strip_groups: int) -> DataFrame:
    strip = F.floor(F.col("row") / strip_groups).cast("int")
    partner = F.explode(F.sequence(F.lit(0), F.floor((F.col("groups") - 1) / strip_groups).cast("int")))
    columns = ["lang", "row", "unseen", "groups"]
    number = F.xxhash64("term")
    cells = known.select(*columns, F.pmod(number, F.col("blocks")).cast("int").alias("block"), number.alias("term"), "share").unionByName(
        groups.filter("blocks > 0").select(*columns, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
                                           F.lit(None).cast("long").alias("term"), F.lit(None).cast("long").alias("share")))
    dealt = cells.withColumn("partner", partner).select(
        "lang", "block", F.least(strip, "partner").alias("strip_a"), F.greatest(strip, "partner").alias("strip_b"), "row", "unseen", "term", "share")
    compared = dealt.groupBy("lang", "block", "strip_a", "strip_b").applyInArrow(
        lambda key, part: _compare_block(strip_groups, key, part), COMPARED)
    priced = compared.groupBy("lang", "a", "b").agg(F.sum("priced").alias("priced"), F.sum("terms").alias("priced_terms"))
    one = groups.select("lang", "source", "terms", F.col("row").alias("a"), F.col("unseen").alias("p"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("row").alias("b"), F.col("unseen").alias("q"))
    # The terms in quadrants that are empty for both groups all cost the same.
    rest = (F.col("terms") - F.coalesce("priced_terms", F.lit(0))) * price(F.col("p"), F.col("q"))
    pairs = one.join(other, "lang").filter("a <> b").join(priced, ["lang", "a", "b"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", (F.coalesce("priced", F.lit(0)) + rest).alias("value"))
    return pairs.withColumn("rank", _rank())


def _terms(known: DataFrame, top_terms: int) -> DataFrame:
    in_lang = share(F.col("lang_count") + 1, F.col("lang_total") + F.col("terms"))
    typical = known.withColumn("q", in_lang).filter(F.col("share") > F.col("q")).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), price(F.col("share"), F.col("q")).alias("value"))
    return typical.withColumn("rank", _rank()).filter(F.col("rank") <= top_terms)


def _rank() -> Column:
    return F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
