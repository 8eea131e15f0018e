"""Main text of web pages, block by block, labelled by a recurrent network.

A page is cut into its leaf blocks (paragraphs, headings, list items, cells).
Each block is described by the tags around it, with their classes, and by its
hashed words.  A bidirectional LSTM reads the blocks of a page in order and
tells for each whether it belongs to the article, so a short line between two
paragraphs is judged by its place.

Pages carry no labels.  Training takes them from pages that mark their parts
with the tags made for that (``article``, ``nav``, ``footer`` ...), and shows
the network the same pages with those tags renamed and with further menus,
notices and comments put in, so that it does not depend on one layout.  Where
no page marks its parts, the made-up layouts hold the pages' long and short texts.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.words import hash_words
from stratus.sources.tables import read_table

# The network is trained on at most so many pages.
TRAINING_PAGES = 400
# Blocks that are read at once: pages are padded to the longest of a batch.
PADDED_BLOCKS = 1 << 14
HIDDEN, PATH_SIZE, WORD_SIZE = 16, 96, 64
EPOCHS, BATCH, RATE = 8, 32, 0.01
REPORT = "page_id long, url string, text string, n_chars long"

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SILENT = frozenset("head script style title noscript template svg math iframe object select textarea".split())
# Any other tag, and any text, ends a head whose end tag is left out.
IN_HEAD = frozenset("head base basefont bgsound link meta title style script noscript noframes template".split())
ENDS_PARAGRAPH = frozenset("p li dt dd tr td th option".split())
# Comments, elements whose content is no markup, tags, and declarations.  In a
# tag a quotation mark opens a value only after an equals sign.
PIECES = re.compile(r"<!--.*?(?P<comment>-->|\Z)|<(?P<raw>script|style|textarea|title)\b[^>]*>.*?(?P<end></(?P=raw)\s*>|\Z)"
                    r"|<(?P<closing>/?)(?P<tag>[a-zA-Z][\w:-]*)(?P<attributes>(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|=)*+)>"
                    r"|<[!?/][^>]*>", re.S | re.I)
CUT_TAG = re.compile(r"<[a-zA-Z/!?]")
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
SPACES = re.compile(r"\s+")

Block = tuple[tuple[str, ...], str, bool]  # tags and classes around it, text, whether it has a link


def page_blocks(page: str) -> list[Block]:
    """The blocks of a page in order; those without text are left out."""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    at, silent, link = 0, 0, False

    def finish() -> None:
        nonlocal link
        text = SPACES.sub(" ", html.unescape("".join(parts))).strip()
        if text:
            blocks.append((tuple(name for _, names in stack for name in names), text, link))
        parts.clear()
        link = False

    def leave_head() -> None:
        nonlocal silent
        if stack and stack[-1][0] == "head":
            stack.pop()
            silent -= 1

    def read(text: str) -> None:
        if text.strip():
            leave_head()
        if not silent:
            parts.append(text)

    # After the last ">" no markup can end, so nothing is searched for there.
    last, m = page.rfind(">") + 1, None
    for m in PIECES.finditer(page, 0, last):
        read(page[at:m.start()])
        at = m.end()
        if not m["tag"]:
            continue
        tag, closing = m["tag"].lower(), bool(m["closing"])
        if not closing and tag not in IN_HEAD:
            leave_head()
        if tag in INLINE:
            link |= tag == "a"
            if tag == "br":
                parts.append(" ")
            continue
        finish()
        if closing:
            if any(name == tag for name, _ in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag not in VOID:
            while stack and stack[-1][0] in ENDS_PARAGRAPH and (stack[-1][0] == "p" or stack[-1][0] == tag):
                stack.pop()
            names = [word.lower() for found in NAMES.findall(m["attributes"]) for word in re.split(r"[\s_-]+", "".join(found)) if word]
            stack.append((tag, (tag, *(f".{word}" for word in names))))
        silent = sum(name in SILENT for name, _ in stack)
    if not m or "" not in (m["comment"], m["end"]):  # else the page ends inside a comment or script
        read(CUT_TAG.split(page[at:])[0])
    finish()
    return blocks


_PLACES: dict[str, int] = {}


def describe(blocks: Sequence[Block]) -> np.ndarray:
    """Feature vectors of blocks."""
    out = np.zeros((len(blocks), PATH_SIZE + WORD_SIZE + 4), np.float32)
    if not len(blocks):
        return out
    for row, (names, text, link) in zip(out, blocks):
        for name in names:
            place = _PLACES.get(name)
            if place is None:
                place = zlib.crc32(name.encode()) % PATH_SIZE
                if len(_PLACES) < 100_000:
                    _PLACES[name] = place
            row[place] = 1
        row[-4:] = link, min(len(text), 1000) / 500, text[-1] in ".!?:;\"'", 1
    raw = [text.encode("utf-8", "replace") for _, text, _ in blocks]
    offsets = np.cumsum([0, *map(len, raw)])
    words, _, at = hash_words(np.frombuffer(b"".join(raw), np.uint8), offsets, fold_case=True)
    owner = np.repeat(np.arange(len(raw)), np.diff(at))
    counts = np.bincount(owner * WORD_SIZE + (words % np.uint64(WORD_SIZE)).astype(np.int64), minlength=len(raw) * WORD_SIZE)
    counts = counts.reshape(len(raw), WORD_SIZE)
    out[:, PATH_SIZE:-4] = counts / np.maximum(1, np.sqrt((counts ** 2).sum(axis=1, keepdims=True)))
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _run(x: np.ndarray, weights: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, list]:
    """States of one direction for sequences (time, page, input), longest first, and what training needs."""
    steps, pages = x.shape[:2]
    inner, drive = weights[-HIDDEN:], x @ weights[:-HIDDEN]
    h, c = np.zeros((pages, HIDDEN), np.float32), np.zeros((pages, HIDDEN), np.float32)
    out, saved = np.zeros((steps, pages, HIDDEN), np.float32), []
    for t in range(steps):
        n = int(np.searchsorted(-lengths, -t))  # pages that go on
        gates = drive[t, :n] + h[:n] @ inner
        i, f, o = (_sigmoid(gates[:, k * HIDDEN:(k + 1) * HIDDEN] + (k == 1)) for k in range(3))
        g = np.tanh(gates[:, 3 * HIDDEN:])
        old_h, old_c = h[:n], c[:n]
        new_c = f * old_c + i * g
        h, c = o * np.tanh(new_c), new_c
        out[t, :n] = h
        saved.append((i, f, o, g, old_h, old_c, new_c))
    return out, saved


def _back(x: np.ndarray, weights: np.ndarray, saved: list, above: np.ndarray) -> np.ndarray:
    """The gradient of one direction's weights, given that of its states."""
    gradient, inner = np.zeros_like(weights), weights[-HIDDEN:]
    dh, dc = np.zeros((0, HIDDEN), np.float32), np.zeros((0, HIDDEN), np.float32)
    for t in range(len(saved) - 1, -1, -1):
        i, f, o, g, old_h, old_c, c = saved[t]
        n = len(i)
        dh, dc = (np.concatenate([d, np.zeros((n - len(d), HIDDEN), np.float32)]) for d in (dh, dc))
        dh = dh + above[t, :n]
        squashed = np.tanh(c)
        dc = dc + dh * o * (1 - squashed ** 2)
        gates = np.concatenate([dc * g * i * (1 - i), dc * old_c * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g ** 2)], axis=1)
        gradient[:-HIDDEN] += x[t, :n].T @ gates
        gradient[-HIDDEN:] += old_h.T @ gates
        dh, dc = gates @ inner.T, dc * f
    return gradient


class BlockLabeller:
    """Weights of both directions and of the output."""

    def __init__(self, generator: np.random.Generator):
        size = PATH_SIZE + WORD_SIZE + 4
        self.weights = [generator.normal(0, 0.1, (size + HIDDEN, 4 * HIDDEN)).astype(np.float32) for _ in range(2)]
        self.weights.append(generator.normal(0, 0.1, (2 * HIDDEN + 1, 1)).astype(np.float32))

    def _forward(self, pages: list[np.ndarray]) -> tuple:
        lengths = np.array([len(page) for page in pages])
        x = np.zeros((2, lengths.max(), len(pages), pages[0].shape[1]), np.float32)
        for k, page in enumerate(pages):
            x[0, :len(page), k], x[1, :len(page), k] = page, page[::-1]
        runs = [_run(x[d], self.weights[d], lengths) for d in range(2)]
        states = [np.column_stack([runs[0][0][:n, k], runs[1][0][:n, k][::-1], np.ones(n, np.float32)]) for k, n in enumerate(lengths)]
        return x, runs, states

    def probabilities(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Chance of each block to be main text, for pages with one block at least, longest first."""
        return [_sigmoid(states @ self.weights[2])[:, 0] for states in self._forward(pages)[2]]

    def gradients(self, pages: list[np.ndarray], labels: list[np.ndarray]) -> list[np.ndarray]:
        x, runs, states = self._forward(pages)
        above, output = np.zeros((2, *runs[0][0].shape), np.float32), np.zeros_like(self.weights[2])
        total = sum(map(len, labels))
        for k, (state, label) in enumerate(zip(states, labels)):
            error = (_sigmoid(state @ self.weights[2])[:, 0] - label)[:, None] / total
            output += state.T @ error
            back = error @ self.weights[2][:-1].T
            above[0, :len(label), k], above[1, :len(label), k] = back[:, :HIDDEN], back[::-1, HIDDEN:]
        return [*(_back(x[d], self.weights[d], runs[d][1], above[d]) for d in range(2)), output]


MAIN = frozenset(("article", "main", ".main", ".article"))
BESIDE = frozenset("nav header footer aside form .nav .menu .header .footer .sidebar .ad .ads .advert .banner .notice .cookie "
                   ".comments .comment .related .share .breadcrumb".split())
LONG_TEXT = 80
# Layouts made up for training: other names for the article, and parts that don't belong to it.
ARTICLES = (("article",), ("main",), ("div", ".content"), ("div", ".post", ".body"), ("section", ".entry"), ("div",), ("td",))
PARTS = (("nav", "ul", "li"), ("div", ".menu", "ul", "li"), ("header", "h1"), ("header", "p"), ("aside", "p"), ("aside", "h3"),
         ("div", ".sidebar", "p"), ("div", ".ad"), ("div", ".advert", "p"), ("div", ".banner"), ("form", "label"), ("form", "p"), ("form", "button"),
         ("div", ".cookie", ".notice", "p"), ("div", ".notice"), ("section", ".comments", "div", ".comment", "p"), ("ol", ".comments", "li"),
         ("div", ".comments", "p"), ("div", ".related", "ul", "li"), ("footer",), ("footer", "p"), ("div", ".footer", "p"), ("div", ".share", "li"))
INSIDE = (("p",), ("p",), ("p",), ("h2",), ("ul", "li"), ("blockquote", "p"), ("pre",), ("table", "tr", "td"), ("figure", "figcaption"))


def marked_labels(blocks: Sequence[Block]) -> np.ndarray:
    """Labels from the tags that name a page's parts."""
    return np.array([not MAIN.isdisjoint(names) and BESIDE.isdisjoint(names) for names, _, _ in blocks], np.float32)


def long_labels(blocks: Sequence[Block]) -> np.ndarray:
    """A guess for pages that name nothing: long texts without links are the article."""
    return np.array([len(text) >= LONG_TEXT and not link and BESIDE.isdisjoint(names) for names, text, link in blocks], np.float32)


def padded_batches(lengths: Sequence[int], most: int) -> Iterator[tuple[int, int]]:
    """Cut falling lengths into ranges of at most ``most`` that stay small when padded, or one."""
    first = 0
    while first < len(lengths):
        end = min(len(lengths), first + max(1, min(most, PADDED_BLOCKS // lengths[first])))
        yield first, end
        first = end


def _varied(blocks: list[Block], labels: np.ndarray, spare: list[str], generator: np.random.Generator) -> tuple[list[Block], np.ndarray]:
    """The same article in a made-up layout."""
    body = ("html", "body", *(("div", ".page") if generator.random() < 0.5 else ()))
    article = ARTICLES[generator.integers(len(ARTICLES))]
    rows: list[tuple[Block, float]] = []

    def parts(inside: tuple[str, ...]) -> None:
        for _ in range(generator.integers(0, 4)):
            names = PARTS[generator.integers(len(PARTS))]
            for _ in range(generator.integers(1, 5)):
                text = spare[generator.integers(len(spare))]
                short = generator.random() < 0.6
                rows.append(((inside + names, " ".join(text.split()[:generator.integers(1, 5)]) if short else text[:400], bool(generator.random() < 0.4)), 0.0))

    parts(body)
    main = [block for block, label in zip(blocks, labels) if label]
    middle = generator.integers(1, len(main) + 1) if main and generator.random() < 0.4 else -1
    for k, (names, text, link) in enumerate(main):
        inner = (names[-1],) if k == 0 or generator.random() < 0.7 else INSIDE[generator.integers(len(INSIDE))]
        rows.append(((body + article + inner, text, link), 1.0))
        if k == middle:
            parts(body + article)
    parts(body + article if generator.random() < 0.3 else body)
    return [row for row, _ in rows], np.array([label for _, label in rows], np.float32)


def train(pages: Sequence[str], seed: int = 0) -> BlockLabeller:
    """Train on pages that mark their parts, and on variations of them."""
    generator = np.random.default_rng(seed)
    model = BlockLabeller(generator)
    parsed = [blocks for blocks in map(page_blocks, pages) if blocks]
    known = [(blocks, labels) for blocks in parsed if (labels := marked_labels(blocks)).any()]
    sources = known or [(blocks, long_labels(blocks)) for blocks in parsed]
    spare = [text for blocks, _ in sources for _, text, _ in blocks]
    examples = known + [_varied(*example, spare, generator) for example in sources for _ in range(3 if known else 4)]
    data = sorted(((describe(blocks), labels) for blocks, labels in examples if blocks), key=lambda x: -len(x[0]))
    batches = [list(zip(*data[a:b])) for a, b in padded_batches([len(x) for x, _ in data], BATCH)]
    mean, spread, step = [np.zeros_like(w) for w in model.weights], [np.zeros_like(w) for w in model.weights], 0
    for _ in range(EPOCHS):
        for k in generator.permutation(len(batches)):
            step += 1
            for i, gradient in enumerate(model.gradients(*map(list, batches[k]))):
                mean[i] = 0.9 * mean[i] + 0.1 * gradient
                spread[i] = 0.99 * spread[i] + 0.01 * gradient ** 2
                model.weights[i] -= RATE * (mean[i] / (1 - 0.9 ** step)) / (np.sqrt(spread[i] / (1 - 0.99 ** step)) + 1e-8)
    return model


def main_texts(pages: Sequence[str], model: BlockLabeller) -> list[str]:
    """The blocks labelled as main text of each page, one a line."""
    out, blocks = [""] * len(pages), [page_blocks(page) for page in pages]
    order = sorted((i for i, own in enumerate(blocks) if own), key=lambda i: -len(blocks[i]))
    for first, end in padded_batches([len(blocks[i]) for i in order], 256):
        some = order[first:end]
        features = describe([block for i in some for block in blocks[i]])
        cuts = np.cumsum([len(blocks[i]) for i in some])[:-1]
        for i, chances in zip(some, model.probabilities(np.split(features, cuts))):
            out[i] = "\n".join(text for (_, text, _), chance in zip(blocks[i], chances) if chance >= 0.5)
    return out


def _extract(model) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 512):
                part = batch.slice(k, 512)
                texts = main_texts([page or "" for page in part.column(2).to_pylist()], model.value)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())],
                                                 names=["page_id", "url", "text", "n_chars"])
    return run


def train_on(pages: DataFrame) -> BlockLabeller:
    """Train on a bounded choice of pages, the same one in every run."""
    rows = pages.filter("length(html) > 0").select("page_id", F.xxhash64("page_id").alias("order"))
    chosen = rows.orderBy("order", "page_id").limit(TRAINING_PAGES).select("page_id")
    # At most TRAINING_PAGES ids are broadcast.
    return train([row.html for row in pages.select("page_id", "html").join(F.broadcast(chosen), "page_id").orderBy("page_id").collect()])


def extract_text(pages: DataFrame, model: BlockLabeller) -> DataFrame:
    """Main text of every page.

    Reads ``page_id``, ``url`` and ``html``.  Null and empty pages, and pages
    without main text, have an empty text.  Repeated rows are all returned.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)
    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(_extract(shared), REPORT)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the pages and extract the text of all."""
    pages = read_table(spark, data_dir, "pages")
    return extract_text(pages, train_on(pages))
