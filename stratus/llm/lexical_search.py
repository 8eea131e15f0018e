"""Ranked lexical search: the best documents for each of a set of texts.

A document scores for every term it shares with an item: rare terms weigh more,
repeats count less and less, and long documents count for less.  One pass over
the documents counts them and the items' terms; a second one puts the documents
of each task into grids of terms and documents and searches them for all items.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.llm.partial_sums import summed_arrays
from stratus.llm.treap import Best, Treap
from stratus.llm.words import IN_TERM, hash_words, stretches, text_bytes
from stratus.sources.tables import read_table

TOP = 20
# Text of the items that are sent to the tasks at once; more items are searched in further passes.
BLOCK_BYTES = 8 << 20
# Documents and cells of one grid.
GRID_DOCUMENTS = 1 << 14
GRID_CELLS = 1 << 20


@dataclass
class Items:
    """A block of items: ``terms`` are the sorted hashes of all their terms.

    ``of_item`` has, for every item, its terms' places in ``terms`` and how
    often it has each.
    """

    ids: list[int | None]
    terms: np.ndarray
    of_item: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, rows: list) -> Items:
        data, offsets = text_bytes(pa.array([row.text for row in rows], pa.string()))
        words, _, at = hash_words(data, offsets, True, IN_TERM)
        terms, places = np.unique(words, return_inverse=True)
        return cls([row.item_id for row in rows], terms,
                   [np.unique(places[a:b], return_counts=True) for a, b in zip(at[:-1], at[1:])])


def _postings(texts: pa.Array, terms: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For stretches of texts: the first text, all texts' lengths in terms, and who has which of ``terms`` how often."""
    data, offsets = text_bytes(texts)
    for first, end in stretches(offsets):
        low = offsets[first]
        words, _, at = hash_words(data[low:offsets[end]], offsets[first:end + 1] - low, True, IN_TERM)
        place = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
        known = np.flatnonzero(terms[place] == words)
        text = np.searchsorted(at, known, "right") - 1
        pairs, times = np.unique(text * len(terms) + place[known], return_counts=True)
        yield first, np.diff(at), pairs // len(terms), pairs % len(terms), times


def _count(docs: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and how many documents have each of ``terms``."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms) + 2, np.int64)
        for batch in batches:
            for _, lengths, _, term, _ in _postings(batch.column(0), terms):
                total[:-2] += np.bincount(term, minlength=len(terms))
                total[-2:] += np.count_nonzero(lengths), lengths.sum()
        yield pa.RecordBatch.from_pylist([{"sums": total.tolist()}])

    total = summed_arrays(docs.select("text").mapInArrow(add, "sums array<long>"), "sums", len(terms) + 2)
    return int(total[-2]), int(total[-1]), total[:-2]


def _search_block(docs: DataFrame, items: Items, top: int) -> DataFrame:
    documents, length, holders = _count(docs, items.terms)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holders.tolist()], np.int64)
    # Terms of like weight are neighbours in the grid, as are documents of like
    # length, so that the maxima of ranges are close to their members.
    row = np.empty(len(weights), np.int64)
    row[np.argsort(weights, kind="stable")] = np.arange(len(weights))

    def search(parts: list[tuple], best: list[Best]) -> None:
        ids, sizes, document, term, times = (np.concatenate(columns) for columns in zip(*parts))
        order = np.argsort(sizes, kind="stable")
        column = np.empty(len(order), np.int64)
        column[order] = np.arange(len(order))
        norm = 75 + 25 * sizes * documents // max(1, length)
        impacts = weights[term] * (1_000_000_000 * times // (1000 * times + 12 * norm[document]))
        some = impacts > 0
        treap = Treap(row[term[some]], column[document[some]], impacts[some])
        for (own, often), found in zip(items.of_item, best):
            treap.search(row[own], often, ids[order], found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(top) for _ in items.ids]
        parts, held, cells = [], 0, 0
        for batch in batches:
            for first, sizes, document, term, times in _postings(batch.column(1), items.terms):
                ids = batch.column(0).slice(first, len(sizes)).to_numpy(zero_copy_only=False).astype(np.int64)
                parts.append((ids, sizes, document + held, term, times))
                held, cells = held + len(sizes), cells + len(term)
                if held >= GRID_DOCUMENTS or cells >= GRID_CELLS:
                    search(parts, best)
                    parts, held, cells = [], 0, 0
        if parts:
            search(parts, best)
        item = pa.array(np.repeat(np.arange(len(best)), [len(found.ids) for found in best]))
        yield pa.RecordBatch.from_arrays(
            [item, pa.array(items.ids, pa.int64()).take(item), pa.array(np.concatenate([found.ids for found in best])),
             pa.array(np.concatenate([found.scores for found in best]))], names=["item", "item_id", "doc_id", "score"])

    found = (docs.filter("doc_id is not null").selectExpr("cast(doc_id as long) doc_id", "text")
             .mapInArrow(run, "item long, item_id long, doc_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents of every item with their rank and score.

    Terms are runs of letters, digits and characters outside ASCII; A-Z count
    as a-z.  Only documents that score above 0 are returned, so an item without
    terms, or an empty table, has no rows.  Equal scores rank by rising
    ``doc_id``; rows without one count in the statistics but are not returned.
    Equal rows of ``items`` count once; texts that share an id are ranked apart.
    """
    items = items.selectExpr("cast(item_id as long) item_id", "text").filter("length(text) > 0").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    found = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks):
        own = Items.of(items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
                       .orderBy("item_id", "text").collect())
        if len(own.terms):
            found = found.union(_search_block(docs, own, top))
    return found


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best documents for every item of the benchmark."""
    return search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
