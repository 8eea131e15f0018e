"""Documents that contain benchmark items, word for word or paraphrased.

Overlapping passages of all documents are compared with the items in a latent
space of few dimensions.  Its axes come from a randomised singular value
decomposition of the TF-IDF vectors of all documents' passages, summed up in
Spark, so words that go together in the corpus count as alike.  Passages near an
item are then read word by word: the longest common subsequence must cover most
of the item, and its rarest words, which carry the answer, must be there.
Upper and lower case are the same in all alphabets.

Words that no item has don't count in a passage's vector, so a larger corpus
doesn't make it less like an item.  Word-for-word copies are also looked up
directly, also where other words around them make a passage unlike the item.

Items are searched in blocks, so memory does not depend on their number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.words import hash_words, stretches, text_bytes
from stratus.sources.tables import read_table

PASSAGE_WORDS, PASSAGE_STEP = 24, 8
# Longer items are compared in parts of at most so many words.
PART_WORDS = 48
BLOCK_ITEMS = 4096
AXES = 64
MIN_COSINE = 0.5
# Share of an item's words that a document must have in the same order, and their least number.
# A shorter item must be there with all its words.
MIN_COMMON, MIN_COMMON_WORDS = 0.6, 5
# Items of fewer words remove no document: such phrases stand in many clean texts.
MIN_REMOVING_WORDS = 8
# The item's rarest words, and how many of them must be found.
ANSWER_WORDS, MIN_ANSWER = 6, 0.5
PRODUCTS = [f"axis_{k}" for k in range(AXES)]
REPORT = "doc_id long, item_id long, cosine double, common_share double, answer_share double, first_word long"


def folded(text: str) -> Column:
    """A text without differences of case; the capitals of "ß" are "SS"."""
    return F.replace(F.lower(text), F.lit("ß"), F.lit("ss"))


def common_length(a: Sequence[int], b: Sequence[int]) -> int:
    """Length of the longest common subsequence, with one bit per element of ``a``."""
    places: dict[int, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full, state = (1 << len(a)) - 1, (1 << len(a)) - 1
    for x in b:
        match = state & places.get(x, 0)
        state = (state + match | state & ~match) & full
    return len(a) - state.bit_count()


class Items:
    """A block of items: their words, the words' weights and the latent axes."""

    def __init__(self, ids: list[int], words: list[np.ndarray]):
        self.ids, self.words = ids, words
        self.terms = np.unique(np.concatenate(words))
        self.weights = np.ones(len(self.terms), np.float32)
        parts = [(k, part) for k, own in enumerate(words) for part in np.array_split(own, -(-len(own) // PART_WORDS))]
        self.owners, self.parts = [k for k, _ in parts], [part for _, part in parts]
        self.rarest: list[list[int]] = []
        self.telling = self.anchors = np.zeros(len(self.terms) + 1, bool)
        self.axes = self.latent = np.zeros((0, 0), np.float32)

    def find(self, words: np.ndarray) -> np.ndarray:
        """Term numbers of words; those in no item get the number after the last."""
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        return np.where(self.terms[at] == words, at, len(self.terms))

    def weigh(self, frequency: dict[int, int], documents: int) -> None:
        """Inverse document frequencies, from the counts of all documents."""
        counts = np.array([frequency.get(k, 0) for k in range(len(self.terms))])
        self.weights = np.log((documents + 1) / (counts + 1)).astype(np.float32) + np.float32(0.01)
        self.telling, self.anchors = np.zeros((2, len(self.terms) + 1), bool)
        for own in self.words:
            weight = dict(zip(own.tolist(), self.weights[self.find(own)].tolist()))
            rarest = sorted(weight, key=lambda x: (-weight[x], x))[:ANSWER_WORDS]
            self.rarest.append(rarest)
            terms = self.find(np.array(rarest, np.uint64))
            self.anchors[terms[0]] = True
            # A text with enough of the rarest words has one of these.
            self.telling[terms[:len(rarest) - ceil(MIN_ANSWER * len(rarest)) + 1]] = True

    def span(self, corpus: np.ndarray) -> None:
        """Set the axes from the corpus' product with random vectors, and place the items in their space."""
        axes, sizes, _ = np.linalg.svd(corpus, full_matrices=False)
        self.axes = axes[:, sizes > 1e-6 * max(sizes.max(initial=0), 1e-30)].astype(np.float32)
        term = self.find(np.concatenate(self.parts))
        row = np.repeat(np.arange(len(self.parts)), [len(part) for part in self.parts])
        self.latent = _unit(_projected(self, term, row, len(self.parts), self.axes))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _copies(items: Items, terms: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Text, item and first word of the first word-for-word copy of each item in each text."""
    places = np.flatnonzero(items.anchors[terms])
    places = places[np.argsort(terms[places], kind="stable")]
    sorted_terms = terms[places]
    for item, words in enumerate(items.words):
        own, anchor = items.find(words), items.rarest[item][0]
        first, end = np.searchsorted(sorted_terms, items.find(np.array([anchor], np.uint64)) + np.array([0, 1]))
        start = places[first:end] - int(np.argmax(words == np.uint64(anchor)))
        start = start[start >= 0]
        text = np.searchsorted(at, start, "right") - 1
        start = start[start + len(own) <= at[text + 1]]
        for k, term in enumerate(own):
            start = start[terms[start + k] == term]
            if not len(start):
                break
        text, which = np.unique(np.searchsorted(at, start, "right") - 1, return_index=True)
        yield from zip(text.tolist(), [item] * len(text), start[which].tolist())


def _passages(items: Items, terms: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Passages with a word that tells of an item.

    Returns the text and the first word of each, its length as a vector, and
    the term numbers of its known words with the passage they are in.
    """
    known = np.concatenate(([0], np.cumsum(np.append(items.weights, np.float32(0))[terms].astype(np.float64) ** 2)))
    telling = np.concatenate(([0], np.cumsum(items.telling[terms])))
    counts = np.diff(at)
    n = np.where(counts > 0, np.maximum(0, -(-(counts - PASSAGE_WORDS) // PASSAGE_STEP)) + 1, 0)
    text = np.repeat(np.arange(len(counts)), n)
    start = at[text] + (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)) * PASSAGE_STEP
    end = np.minimum(start + PASSAGE_WORDS, at[text + 1])
    near = telling[end] > telling[start]
    text, start, end = text[near], start[near], end[near]
    size = end - start
    row = np.repeat(np.arange(len(start)), size)
    term = terms[np.repeat(start - np.cumsum(size) + size, size) + np.arange(len(row))]
    return text, start, np.sqrt(known[end] - known[start]), term[term < len(items.terms)], row[term < len(items.terms)]


def _projected(items: Items, term: np.ndarray, row: np.ndarray, n: int, axes: np.ndarray) -> np.ndarray:
    """Passages' TF-IDF vectors times ``axes``."""
    out = np.zeros((n, axes.shape[1]), np.float32)
    for k in range(0, len(term), 1 << 16):
        part, own = term[k:k + (1 << 16)], row[k:k + (1 << 16)]
        first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        out[own[first]] += np.add.reduceat(axes[part] * items.weights[part, None], first)
    return out


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Ids, word hashes and offsets of stretches of texts."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        for first, end in stretches(offsets):
            words, _, at = hash_words(data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first])
            yield batch.column(0).slice(first, end - first), words, at


def _frequencies(shared) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, counts = shared.value, np.zeros(len(shared.value.terms) + 1, np.int64)
        for _, words, at in _hashed(batches):
            pairs = np.repeat(np.arange(len(at) - 1), np.diff(at)) * len(counts) + items.find(words)
            counts += np.bincount(np.unique(pairs) % len(counts), minlength=len(counts))
        found = np.flatnonzero(counts[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], names=["term", "n"])
    return run


def _products(shared) -> Callable:
    """The passages' matrix, transposed, times itself times random vectors: a row for each term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        axes = np.random.default_rng(0).normal(size=(len(items.terms), AXES)).astype(np.float32)
        total = np.zeros(axes.shape)
        for _, words, at in _hashed(batches):
            text, _, size, term, row = _passages(items, items.find(words), at)
            rows = _projected(items, term, row, len(text), axes) / np.maximum(size, 1e-6)[:, None] ** 2
            for k in range(0, len(term), 1 << 16):
                part = k + np.argsort(term[k:k + (1 << 16)], kind="stable")
                own = term[part]
                first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
                total[own[first]] += np.add.reduceat(rows[row[part]] * items.weights[own, None], first)
        found = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(found), *map(pa.array, total[found].T)], names=["term", *PRODUCTS])
    return run


def _search(shared) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        for ids, words, at in _hashed(batches):
            terms = items.find(words)
            text, start, _, term, row = _passages(items, terms, at)
            found: dict[tuple[int, int], tuple] = {}
            for low in range(0, len(text), 4096):
                high = min(low + 4096, len(text))
                a, b = np.searchsorted(row, (low, high))
                latent = _projected(items, term[a:b], row[a:b] - low, high - low, items.axes)
                cosines = _unit(latent) @ items.latent.T
                for k, part in np.argwhere(cosines >= MIN_COSINE).tolist():
                    item, place = items.owners[part], int(start[low + k])
                    own, rarest = items.words[item], items.rarest[item]
                    around = words[max(at[text[low + k]], place - len(own)):min(at[text[low + k] + 1], place + PASSAGE_WORDS + len(own))].tolist()
                    answer = len(set(rarest).intersection(around)) / len(rarest)
                    if answer < MIN_ANSWER:
                        continue
                    common = common_length(own.tolist(), around)
                    if common < min(len(own), max(MIN_COMMON * len(own), MIN_COMMON_WORDS)):
                        continue
                    key = int(text[low + k]), item
                    found[key] = max(found.get(key, ()), (common / len(own), answer, float(cosines[k, part]), place - int(at[text[low + k]])))
            for own_text, item, place in _copies(items, terms, at):
                found[own_text, item] = 1.0, 1.0, 1.0, place - int(at[own_text])
            if found:
                rows = [(items.ids[item], cosine, share, answer, place) for (_, item), (share, answer, cosine, place) in found.items()]
                columns = [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.float64(), pa.float64(), pa.float64(), pa.int64()))]
                yield pa.RecordBatch.from_arrays([ids.take(pa.array([k for k, _ in found])), *columns],
                                                 names=[field.split()[0] for field in REPORT.split(", ")])
    return run


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and an item (``item_id``, ``text``) that it contains.

    Null and empty items are in no document, and null and empty
    documents contain nothing.  Rows with the same ``doc_id`` are searched each
    by itself.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), folded("text").alias("text"))
    out = docs.sparkSession.createDataFrame([], REPORT)
    documents, block = None, []

    def search() -> DataFrame:
        items = Items([i for i, _ in block], [words for _, words in block])
        counted = texts.mapInArrow(_frequencies(context.broadcast(items)), "term long, n long").groupBy("term").agg(F.sum("n")).collect()
        items.weigh({row[0]: row[1] for row in counted}, documents)
        corpus = np.zeros((len(items.terms), AXES), np.float32)
        products = texts.mapInArrow(_products(context.broadcast(items)), ", ".join(["term long", *(f"{name} double" for name in PRODUCTS)]))
        for term, *values in products.groupBy("term").agg(*map(F.sum, PRODUCTS)).collect():
            corpus[term] = values
        items.span(corpus)
        return texts.mapInArrow(_search(context.broadcast(items)), REPORT)

    for row in benchmark.select(F.col("item_id").cast("long").alias("item_id"), folded("text").alias("text")).filter("text is not null").toLocalIterator():
        raw = row.text.encode()
        words, _, _ = hash_words(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]))
        if len(words):
            block.append((row.item_id, words))
        if len(block) == BLOCK_ITEMS:
            documents = documents or texts.count()
            out, block = out.union(search()), []
    if block:
        documents = documents or texts.count()
        out = out.union(search())
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least_words: int = MIN_REMOVING_WORDS) -> DataFrame:
    """The documents that contain no benchmark item of at least ``least_words`` words, with all their columns.

    Rows are judged by their text, so those with equal or null ids are told
    apart.
    """
    long_items = benchmark.filter(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")) >= least_words)
    found = find_contamination(docs.select(F.xxhash64("text").alias("doc_id"), "text"), long_items)
    hit = found.select(F.col("doc_id").alias("hit")).distinct()
    return docs.join(hit, F.xxhash64(docs["text"]) == hit["hit"], "left_anti")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
