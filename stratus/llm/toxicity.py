"""Toxicity of documents, from a string kernel over their words.

Two words are alike if they share subsequences of four letters; each letter
skipped in between lowers the weight of a match.  So an insult is still known
with characters put in between or with another ending.  A support vector machine
works on the likeness of a word to a few hundred landmark words (Nyström's
approximation of the kernel).

Labels are given for documents, while an insult is a word.  Training picks the words
of toxic sentences that tell them most from clean ones, by how often their letter
groups occur in either, and trains on those against words of clean sentences.
Each round adds the words of clean texts that the machine finds worst.  A
document is judged by its three worst words, because a clean text may have one
that resembles an insult by chance.

The trained machine is linear in the subsequences, so it becomes one table of
weights, and scoring a text is a few table look-ups for each of its bytes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.words import hash_words, mix, stretches, text_bytes
from stratus.sources.tables import read_table

# The classifier is trained on at most so many labelled documents of each
# class; everything else covers all rows.
TRAINING_TOXIC, TRAINING_CLEAN = 1500, 2500
# Bytes of text whose words are scored at a time.
SCORED_BYTES = 1 << 18
LANDMARKS = 400
ROUNDS = 4
# A document is judged by so many of its worst words.
WORST = 3
# Standard deviations by which a letter group must be too frequent in toxic texts.
LEAST_EXCESS = 3.0
THRESHOLD = 0.3
DECAY = 0.8
# Distances from each letter of a subsequence to the next; the first has no gaps.
GAPS = tuple(product((1, 2), repeat=3))
START, OTHER = 1, 62
# Subsequences are numbered by a hash.
SIZE = 1 << 20
REPORT = "doc_id long, held_out boolean, score double, predicted int"


def _letter_classes() -> np.ndarray:
    out = np.full(256, OTHER, np.int32)
    out[97:123] = out[65:91] = np.arange(2, 28)
    out[48:58] = 61
    out[192:] = 60
    out[128:192] = 28 + np.arange(64) % 32
    return out


_CLASSES = _letter_classes()
_LETTER_KEYS = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32).reshape(4, 64)


def squeeze(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts without marks inside words ("a.b-c") and without blanks between single letters ("a b c")."""
    blank = np.concatenate(([True, True], np.isin(data, (32, 9, 10, 11, 12, 13)), [True, True]))
    blank[offsets[1:-1] + 2] = True
    letter = ~blank[2:-2]
    single = np.concatenate(([False], letter & blank[1:-3] & blank[3:-1], [False]))
    keep = ~(letter & (_CLASSES[data] == OTHER) & ~blank[1:-3] & ~blank[3:-1]) & ~(~letter & single[:-2] & single[2:])
    keep[offsets[:-1][offsets[:-1] < len(data)]] = True
    return data[keep], np.concatenate(([0], np.cumsum(keep)))[offsets]


def kernel_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end bytes of the words of texts that begin with a blank, and each text's first word."""
    _, starts, at = hash_words(data, offsets)
    gap = np.append(np.flatnonzero(np.isin(data, (32, 9, 10, 11, 12, 13))), len(data))
    return starts, gap[np.searchsorted(gap, starts)], at


def _codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each set of gaps: subsequence codes by byte, whether they lie in one word, their weight."""
    letters = _CLASSES[data]
    letters[starts - 1] = START
    limit = np.zeros(len(data), np.int64)
    sizes = ends - starts + 1
    limit[np.repeat(starts - 1 - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())] = np.repeat(ends, sizes)
    place, n = np.arange(len(data)), len(data)
    keys = [keys[np.append(letters, np.zeros(8, np.int32))] for keys in _LETTER_KEYS]
    for gaps in GAPS:
        at = np.cumsum((0, *gaps)).tolist()
        total = keys[0][:n] + keys[1][at[1]:n + at[1]] + keys[2][at[2]:n + at[2]] + keys[3][at[3]:n + at[3]]
        yield (total ^ total >> np.uint32(15)) & np.uint32(SIZE - 1), place + at[3] < limit, DECAY ** (at[3] - 3)


def _norms(sizes: np.ndarray) -> np.ndarray:
    """Length of a word's feature vector if its subsequences differ (with its start mark)."""
    total = sum(DECAY ** (2 * (sum(gaps) - 3)) * np.maximum(0, sizes + 1 - sum(gaps)) for gaps in GAPS)
    return np.sqrt(np.maximum(total, 1.0))


def word_scores(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Sum of the table's weights over each word's subsequences, scaled by its length."""
    if not len(starts):
        return np.zeros((0, *table.shape[1:]), np.float32)
    total = np.zeros((len(data), *table.shape[1:]), np.float32)
    for code, inside, weight in _codes(data, starts, ends):
        values = table[code] * np.float32(weight)
        values[~inside] = 0
        total += values
    sums = np.add.reduceat(total, starts - 1)
    return sums / _norms(ends - starts).reshape(-1, *[1] * (table.ndim - 1))


def _joined(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words as one text with their starts and ends."""
    data = np.frombuffer(b" " + b" ".join(words), np.uint8)
    sizes = np.array([len(word) for word in words])
    ends = np.cumsum(sizes + 1)
    return data, ends - sizes, ends


def _likeness(words: list[bytes], landmarks: list[bytes], root: np.ndarray | None = None) -> np.ndarray:
    """Kernel values of words and landmarks, or those times ``root``."""
    data, starts, ends = _joined(landmarks)
    norms, owner = _norms(ends - starts), np.repeat(np.arange(len(starts)), ends - starts + 1)
    found = [(code[inside], owner[inside], weight) for code, inside, weight in _codes(data, starts, ends)]
    known = np.unique(np.concatenate([code for code, _, _ in found]))
    rows = np.zeros((len(known) + 1, len(landmarks)), np.float32)
    for code, own, weight in found:
        np.add.at(rows, (np.searchsorted(known, code) + 1, own), weight / norms[own])
    index = np.zeros(SIZE, np.int32)
    index[known] = np.arange(1, len(known) + 1)
    out = []
    for k in range(0, len(words), 500):
        data, starts, ends = _joined(words[k:k + 500])
        total = np.zeros((len(data), len(landmarks)), np.float32)
        for code, inside, weight in _codes(data, starts, ends):
            total += rows[np.where(inside, index[code], 0)] * np.float32(weight)
        values = (np.add.reduceat(total, starts - 1) / _norms(ends - starts)[:, None]).astype(np.float32)
        out.append(values if root is None else values @ root)
    return np.concatenate(out)


def _support_vectors(features: np.ndarray, signs: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Weights (the last is the offset) of a squared-hinge machine; ``signs`` are 1 or -1."""
    size = features.shape[1] + 1
    weights = np.zeros(size)
    for _ in range(12):
        square, target = 1e-5 * np.eye(size), np.zeros(size)
        for k in range(0, len(features), 4096):
            x = np.column_stack([features[k:k + 4096], np.ones(len(features[k:k + 4096]))]).astype(np.float64)
            sign = signs[k:k + 4096]
            active = sign * (x @ weights) < 1
            part = x[active] * costs[k:k + 4096][active, None]
            square += part.T @ x[active]
            target += part.T @ sign[active]
        new = np.linalg.solve(square, target)
        if np.allclose(new, weights, atol=1e-6):
            break
        weights = new
    return weights


def _train_table(positive: list[bytes], negative: Counter[bytes], generator: np.random.Generator) -> tuple[np.ndarray, float]:
    """The subsequence weights and offset of a machine trained on words."""
    pick = lambda words, n: [words[i] for i in generator.permutation(len(words))[:n]]
    # The commonest insults are landmarks, and some of the rare ones and of clean words.
    counts = Counter(positive)
    common = sorted(counts, key=lambda word: (-counts[word], word))
    landmarks = common[:LANDMARKS // 2] + pick(common[LANDMARKS // 2:], LANDMARKS // 4)
    landmarks += pick(sorted(set(negative) - set(landmarks)), LANDMARKS - len(landmarks))
    # Spellings made up from the insults, with a character put between letters.
    cuts = [(word, int(generator.integers(1, max(2, len(word)))), bytes([mark]))
            for word, mark in zip(common, generator.choice(list(b".-*_"), len(common)))]
    words = common + [word[:k] + mark + word[k:] for word, k, mark in cuts] + sorted(negative)
    signs = np.where(np.arange(len(words)) < 2 * len(common), 1.0, -1.0)
    shares = np.array([counts[word] for word in common] * 2, float)
    # Words count by how often they were found, so a common clean word outweighs a rare insult like it.
    clean = np.array([negative[word] for word in sorted(negative)], float)
    costs = np.concatenate([0.5 * shares / shares.sum(), 0.5 * clean / max(1.0, clean.sum())])
    values, vectors = np.linalg.eigh(_likeness(landmarks, landmarks).astype(np.float64))
    good = values > 1e-4 * values.max()
    root = (vectors[:, good] / np.sqrt(values[good])).astype(np.float32)
    weights = _support_vectors(_likeness(words, landmarks, root), signs, costs)
    by_landmark = root @ weights[:-1]
    data, starts, ends = _joined(landmarks)
    share = np.repeat(by_landmark / _norms(ends - starts), ends - starts + 1)
    table = np.zeros(SIZE, np.float32)
    for code, inside, weight in _codes(data, starts, ends):
        np.add.at(table, code[inside], share[inside] * weight)
    return table, float(weights[-1])


def _excess(texts: list[bytes], toxic: np.ndarray) -> np.ndarray:
    """How much more often than by chance toxic texts have a subsequence."""
    counts = np.zeros((2, SIZE), np.float32)
    for text, label in zip(texts, toxic):
        data = np.frombuffer(text, np.uint8)
        starts, ends, _ = kernel_words(data, np.array([0, len(data)]))
        if len(starts):
            counts[int(label), np.unique(np.concatenate([code[inside] for code, inside, _ in _codes(data, starts, ends)]))] += 1
    expected = counts.sum(axis=0) * toxic.mean()
    # A group that is as common in clean texts marks a language, not an insult.
    return np.where(counts[1] > counts[0], (counts[1] - expected) / np.sqrt(expected + 1), 0).astype(np.float32)


def _telling(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, excess: np.ndarray) -> np.ndarray:
    """How telling the most telling subsequence of each word is.

    With gaps they span seven letters, so they also tell a compound from its common parts.
    """
    return np.max([np.maximum.reduceat(np.where(inside, excess[code], -100), starts - 1)
                   for code, inside, _ in _codes(data, starts, ends)], axis=0)


class ToxicityModel:
    """A trained table, and how a text's worst words become a probability."""

    def __init__(self, table: np.ndarray, slopes: np.ndarray, offset: float):
        self.table, self.slopes, self.offset = table, slopes, offset

    def worst(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The highest word scores of each text in falling order, -2 where words lack; texts start with a blank."""
        data, offsets = squeeze(data, offsets)
        starts, ends, at = kernel_words(data, offsets)
        out = np.full((len(offsets) - 1, WORST), -2.0)
        full = np.flatnonzero(np.diff(at))
        if len(full):
            cuts = [0]
            while cuts[-1] < len(starts):
                cuts.append(max(cuts[-1] + 1, int(np.searchsorted(starts, starts[cuts[-1]] + SCORED_BYTES))))
            scores = np.concatenate([word_scores(data[low:ends[b - 1]], starts[a:b] - low, ends[a:b] - low, self.table)
                                     for a, b in zip(cuts, cuts[1:]) for low in [starts[a] - 1]])
            owner = np.repeat(np.arange(len(full)), np.diff(at)[full])
            for k in range(WORST):
                out[full, k] = highest = np.maximum.reduceat(scores, at[full])
                found = np.flatnonzero(scores == highest[owner])
                scores[found[np.unique(owner[found], return_index=True)[1]]] = -2
        return out

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.worst(data, offsets) @ self.slopes + self.offset, -30, 30)))


def words_to_train_on(text: str) -> bytes:
    """A whole text's words after a blank each, every word at most ``WORST`` times.

    More repeats don't change which words are the worst, so a long text gives a
    short list.
    """
    raw = b" " + text.encode()
    words = squeeze(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]))[0].tobytes().split()
    seen: Counter[bytes] = Counter()
    out = [b""]
    for word in words:
        seen[word] += 1
        if seen[word] <= WORST:
            out.append(word)
    return b" ".join(out)


def train(texts: list[str], toxic: list[bool], seed: int = 0) -> ToxicityModel:
    """Train on labelled texts."""
    return train_on_words(list(map(words_to_train_on, texts)), toxic, seed)


def train_on_words(raw: list[bytes], toxic: list[bool], seed: int = 0) -> ToxicityModel:
    """Train on the words of labelled texts.  Without both classes every text gets the share of toxic ones."""
    generator = np.random.default_rng(seed)
    labels = np.array(toxic, bool)
    if not labels.any() or labels.all():
        share = float(labels.mean()) if len(labels) else 0.0
        return ToxicityModel(np.zeros(SIZE, np.float32), np.zeros(WORST), -30.0 if share == 0 else 30.0)
    excess, table = _excess(raw, labels), None
    positive: list[bytes] = []
    negative: Counter[bytes] = Counter()
    for _ in range(ROUNDS):
        for text, label in zip(raw, labels):
            if label and table is not None:
                continue
            data = np.frombuffer(text, np.uint8)
            starts, ends, _ = kernel_words(data, np.array([0, len(data)]))
            if not len(starts):
                continue
            word = lambda k: text[starts[k]:ends[k]]
            if label:
                telling = _telling(data, starts, ends, excess)
                positive += {word(k) for k in np.flatnonzero(telling >= max(telling.max() / 2, LEAST_EXCESS))}
            else:
                worst = [] if table is None else [int(word_scores(data, starts, ends, table).argmax())]
                negative.update(map(word, {*worst, *generator.integers(0, len(starts), 4).tolist()}))
        if not positive:
            return ToxicityModel(np.zeros(SIZE, np.float32), np.zeros(WORST), float(np.log(labels.mean() / (1 - labels.mean()))))
        table, _ = _train_table(positive, negative, generator)
    model = ToxicityModel(table, np.ones(WORST), 0.0)
    worst = np.concatenate([model.worst(np.frombuffer(text, np.uint8), np.array([0, len(text)])) for text in raw])
    # Logistic scale by Newton's method, slightly held back so that it stays finite.
    x, weights, held = np.column_stack([worst, np.ones(len(worst))]), np.zeros(WORST + 1), np.append(np.full(WORST, 0.02), 0.001)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag(held)
        weights += np.linalg.solve(hessian, x.T @ (labels - p) - held * weights)
    return ToxicityModel(table, weights[:-1], float(weights[-1]))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def train_on(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on a bounded choice of labelled documents that are not held out."""
    usable = labels.filter(~held_out() & F.col("toxic").isNotNull()).select(F.col("doc_id").alias("id"), "toxic")
    chosen = [usable.filter(condition).orderBy(F.xxhash64("id"), "id").limit(n)
              for condition, n in (("toxic = 1", TRAINING_TOXIC), ("toxic = 0", TRAINING_CLEAN))]
    # At most TRAINING_TOXIC + TRAINING_CLEAN ids are broadcast.
    texts = (docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), F.col("doc_id") == F.col("id"))
             .select("id", F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic")))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [words_to_train_on(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.binary()), batch.column(2)], names=["id", "words", "toxic"])

    rows = texts.mapInArrow(split, "id long, words binary, toxic int").orderBy("id").collect()
    return train_on_words([bytes(row.words) for row in rows], [row.toxic == 1 for row in rows])


def _score(model) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(2))
            scores = [model.value.probabilities(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]) for a, b in stretches(offsets, 1 << 18)]
            scores = np.concatenate(scores) if scores else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(scores), pa.array((scores >= THRESHOLD).astype(np.int32))],
                                             names=["doc_id", "held_out", "score", "predicted"])
    return run


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every document by its whole text.

    Null and empty texts score as texts without any insult.  Reads ``doc_id``
    and ``text``; repeated rows score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(held_out(), F.lit(False)).alias("held_out"),
                       F.concat(F.lit(" "), F.coalesce("text", F.lit(""))).alias("text"))
    return rows.mapInArrow(_score(shared), REPORT)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents and score all."""
    docs = read_table(spark, data_dir, "documents")
    return score_documents(docs, train_on(docs, read_table(spark, data_dir, "labels")))
