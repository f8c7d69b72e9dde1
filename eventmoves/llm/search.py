"""The best documents for each text of a query set, by the words they share.

Both sides are vectors with a coordinate for each term: a document's says how much the
term stands out in it, an item's how rare the term is, times its occurrences in the item.
A score is their product.  Items and documents form hierarchies whose nodes hold the
greatest value of each coordinate, so the product of two nodes bounds every score between
them.  The search descends both at once and leaves out pairs of nodes whose bound is below
the weakest of the items' k-th best scores so far.  Nothing else is left out, so results
are exact.

1. Documents are read once for their terms, keeping only those that items have.
2. Each task searches its documents and returns its k best for each item.
3. The best of those are the result, ``k`` rows from each task to rank for an item.

Items are handled in blocks of about ``BLOCK`` characters, which bounds what tasks hold;
each block reads the documents again.

Terms are runs of letters, digits and characters beyond ASCII; A to Z count as a to z.
They are told apart by 64-bit hashes.  Null text has no terms.  Rows of items that are
equal in id and text are one item, others with the same id are ranked each by itself;
repeated documents are each ranked.  A null document id comes last among equal scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmoves.llm.bytetext import BYTE_CODES, column_bytes, document_runs, ranges, releasing, span_hashes, word_spans
from eventmoves.session import written
from eventmoves.sources.tables import read_table

TOP = 10
BLOCK = 1 << 20
#: Children of a node, and documents under a node of each level.
FAN = 8
LEVELS = [FAN**i for i in range(4)]
#: Coordinates of all documents that are searched together.
CELLS = 1 << 22
#: Directions along which vectors are compared to put similar ones together.
DIRECTIONS = 16
#: Stands for a null document id inside tasks.
NO_ID = 2**63 - 1

_bytes = np.arange(256)
BETWEEN = ~((_bytes >= 128) | np.isin(_bytes, list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")))
CODES = BYTE_CODES.copy()
CODES[ord("A") : ord("Z") + 1] = BYTE_CODES[ord("a") : ord("z") + 1]


def text_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text that each term stands in, and the term's hash."""
    starts, ends = word_spans(data, offsets, BETWEEN)
    return np.searchsorted(offsets, starts, "right") - 1, span_hashes(CODES[data], starts, ends)


def _count_terms(vocabulary: np.ndarray):
    """``doc_id, n, terms, counts``: all terms of a text, and those of the vocabulary by number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = column_bytes(batch.column(1))
            for a, b in document_runs(offsets):
                doc, term = text_terms(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                at = np.searchsorted(vocabulary, term)
                known = vocabulary[np.minimum(at, len(vocabulary) - 1)] == term
                pairs, counts = np.unique(doc[known] * len(vocabulary) + at[known], return_counts=True)
                ends = np.searchsorted(pairs, np.arange(b - a + 1) * len(vocabulary)).astype(np.int32)
                lists = (pa.ListArray.from_arrays(ends, pa.array(v.astype(np.int32))) for v in (pairs % len(vocabulary), counts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(np.bincount(doc, minlength=b - a)), *lists],
                    names=["doc_id", "n", "terms", "counts"],
                )

    return run


def similar_together(points: np.ndarray, sizes: list[int]) -> np.ndarray:
    """An order of the points in which each run of a size, from the start on, holds similar ones.

    ``sizes`` ascend, each a multiple of the one before.
    """
    order, waiting = np.arange(len(points)), [(0, len(points))]
    while waiting:
        a, b = waiting.pop()
        size = max((s for s in sizes if s < b - a), default=0)
        if not size:
            continue
        cut = size * (-(-(b - a) // size) // 2)
        part = points[order[a:b]]
        order[a:b] = order[a:b][np.argpartition(part[:, part.var(axis=0).argmax()], cut)]
        waiting += [(a, a + cut), (a + cut, b)]
    return order


@dataclass
class ItemNode:
    """Items by number, their terms, and for each term the greatest weight; a leaf has all weights."""

    items: np.ndarray
    terms: np.ndarray
    most: np.ndarray
    weights: np.ndarray | None = None
    children: list[ItemNode] = field(default_factory=list)


def _leaf(items: np.ndarray, vectors: list[tuple[np.ndarray, np.ndarray]]) -> ItemNode:
    terms = np.unique(np.concatenate([vectors[i][0] for i in items]))
    weights = np.zeros((len(terms), len(items)), np.int64)
    for column, i in enumerate(items):
        weights[np.searchsorted(terms, vectors[i][0]), column] = vectors[i][1]
    return ItemNode(items, terms, weights.max(axis=1, initial=0), weights)


def _parent(children: list[ItemNode]) -> ItemNode:
    terms = np.unique(np.concatenate([c.terms for c in children]))
    most = np.zeros(len(terms), np.int64)
    for c in children:
        at = np.searchsorted(terms, c.terms)
        most[at] = np.maximum(most[at], c.most)
    return ItemNode(np.concatenate([c.items for c in children]), terms, most, children=children)


def item_tree(vectors: list[tuple[np.ndarray, np.ndarray]], directions: np.ndarray) -> ItemNode:
    """The hierarchy over items, given as term numbers and weights."""
    points = np.stack([w @ directions[t] for t, w in vectors])
    sizes = [FAN**i for i in range(1, 2 + int(math.log(len(vectors), FAN)))]
    order = similar_together(points, sizes)
    nodes = [_leaf(order[a : a + FAN], vectors) for a in range(0, len(order), FAN)]
    while len(nodes) > 1:
        nodes = [_parent(nodes[a : a + FAN]) for a in range(0, len(nodes), FAN)]
    return nodes[0]


class Search:
    """The best documents so far for each item of a tree."""

    def __init__(self, items: ItemNode, top: int):
        self.items, self.top = items, top
        many = len(items.items)
        self.weakest = np.ones(many, np.int64)
        self.ids, self.scores = [np.zeros(0, np.int64)] * many, [np.zeros(0, np.int64)] * many
        self.scored = 0  # pairs of an item and a document that were scored

    def add(self, ids: np.ndarray, values: np.ndarray, directions: np.ndarray) -> None:
        """Searches documents, given as rows with a value for each term."""
        order = similar_together(values.astype(np.float32) @ directions, LEVELS)
        self.doc_ids, self.levels = ids[order], [values[order]]
        for _ in LEVELS[1:]:
            below = self.levels[-1]
            self.levels.append(np.maximum.reduceat(below, np.arange(0, len(below), FAN), axis=0))
        self._descend(self.items, len(LEVELS) - 1, np.arange(len(self.levels[-1])))

    def _descend(self, node: ItemNode, level: int, places: np.ndarray) -> None:
        values = self.levels[level][np.ix_(places, node.terms)].astype(np.int64)
        possible = values @ node.most >= self.weakest[node.items].min()
        places = places[possible]
        if not len(places):
            return
        if level == 0 and node.weights is not None:
            self._rank(node, self.doc_ids[places], values[possible] @ node.weights)
            return
        if level:
            places = (places[:, None] * FAN + np.arange(FAN)).ravel()
            places = places[places < len(self.levels[level - 1])]
        for child in node.children or [node]:
            self._descend(child, max(level - 1, 0), places)

    def _rank(self, node: ItemNode, ids: np.ndarray, scores: np.ndarray) -> None:
        self.scored += scores.size
        for item, own in zip(node.items.tolist(), scores.T):
            good = own >= self.weakest[item]
            if good.any():
                ranked, found = np.append(self.scores[item], own[good]), np.append(self.ids[item], ids[good])
                best = np.lexsort((found, -ranked))[: self.top]
                self.scores[item], self.ids[item] = ranked[best], found[best]
                if len(best) == self.top:
                    self.weakest[item] = ranked[best[-1]]


def _search(items: ItemNode, item_ids: list[int | None], directions: np.ndarray, documents: int, length: int, top: int):
    """Each task's best documents for each item: ``item, item_id, doc_id, score``."""
    terms = len(directions)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(items, top)
        rows = max(1, CELLS // terms)
        for batch in batches:
            ids, n = np.asarray(batch.column(0).fill_null(NO_ID)), np.asarray(batch.column(1))
            for a in range(0, len(batch), rows):
                part = slice(a, a + rows)
                term, count = batch.column(2)[part], batch.column(3)[part]
                row = np.repeat(np.arange(len(term)), np.asarray(term.value_lengths()))
                times = np.asarray(count.flatten()).astype(np.int64)
                rarity = 25 + 75 * n[part] * documents // length
                values = np.zeros((len(term), terms), np.int32)
                values[row, np.asarray(term.flatten())] = 1_000_000_000 * times // (1000 * times + 8 * rarity[row])
                search.add(ids[part], values, directions)
        sizes = list(map(len, search.ids))
        if sum(sizes):
            item = np.repeat(np.arange(len(sizes)), sizes)
            found = np.concatenate(search.ids)
            columns = [pa.array(item.astype(np.int32)), pa.array(item_ids, pa.int64()).take(pa.array(item))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found, mask=found == NO_ID), pa.array(np.concatenate(search.scores))], names=["item", "item_id", "doc_id", "score"])

    return run


def _best_for_block(texts: DataFrame, items: list[tuple[int | None, str]], top: int) -> DataFrame | None:
    data, offsets = column_bytes(pa.array([text for _, text in items], pa.string()))
    owner, term = text_terms(data, offsets)
    vocabulary = np.unique(term)
    if not len(vocabulary):
        return None
    counted = written(texts.mapInArrow(releasing(_count_terms(vocabulary)), "doc_id long, n long, terms array<int>, counts array<int>"), "terms").where("n > 0")
    documents, length = counted.agg(F.count("*"), F.sum("n")).first()
    if not documents:
        return None
    holding = np.zeros(len(vocabulary), np.int64)
    for number, many in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most the vocabulary
        holding[number] = many
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * h + 1))) for h in holding.tolist()], np.int64)
    pairs, times = np.unique(owner * len(vocabulary) + np.searchsorted(vocabulary, term), return_counts=True)
    edges = np.searchsorted(pairs, np.arange(len(items) + 1) * len(vocabulary))
    number = pairs % len(vocabulary)
    vectors = [(number[a:b], weight[number[a:b]] * times[a:b]) for a, b in zip(edges, edges[1:])]
    directions = np.random.default_rng(0).choice(np.array([-1, 1], np.float32), (len(vocabulary), DIRECTIONS)) * weight[:, None].astype(np.float32)
    search = _search(item_tree(vectors, directions), [i for i, _ in items], directions, documents, length, top)
    return counted.mapInArrow(releasing(search), "item int, item_id long, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text", top: int = TOP) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` documents of each item that share a term with it."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    asked = items.select(F.col(item_id_col).cast("long").alias("item_id"), F.col(item_text_col).cast("string").alias("text")).where("text is not null").distinct()
    blocks = (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK + 1
    found = []
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        best = _best_for_block(texts, [tuple(r) for r in rows], top)
        if best is not None:
            found.append(best.withColumn("block", F.lit(block)))
    if not found:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("block", "item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def search_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
