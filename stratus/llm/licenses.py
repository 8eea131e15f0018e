"""License scan: find license texts and notices by templates with markup.

A template's mandatory words must stand in the text exactly; optional regions
may be left out and replaceable ones hold a bounded number of any words.  All
templates are compiled into one automaton over words.  A text is only read by it
from places where the first two words of some template stand.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stratus.llm.license_texts import PHRASES, TEMPLATES
from stratus.llm.words import IN_TERM, hash_words, stretches, text_bytes
from stratus.sources.tables import read_table

_TAG = re.compile(r'<<(beginOptional|endOptional|var words="(\d+)-(\d+)")>>')
# Sets of states are numbered as they come up; beyond this many they are forgotten.
MAX_STATES = 200_000

FOUND = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
         "score double, places array<struct<label:string,first_word:long,n_words:long>>")


def _hashes(text: str) -> list[int]:
    data = np.frombuffer(text.encode(), np.uint8)
    return hash_words(data, np.array([0, len(data)]), True, IN_TERM)[0].tolist()


class TokenAutomaton:
    """Templates as one automaton whose input is numbered words (0: in no template).

    Places between words are states.  Sets of states that can hold at once are
    numbered when they first come up, which makes a step one look-up.
    """

    def __init__(self, templates: Iterable[tuple[str, str]]) -> None:
        self.steps: list[tuple[int | None, int] | None] = []  # by state: (word, or None for any; next state)
        self.skips: list[list[int]] = []
        self.ends: dict[int, str] = {}
        starts, words = [], set()
        for label, template in templates:
            starts.append(len(self.steps))
            words.update(self._compile(label, template))
        self.vocabulary = np.array(sorted(words), np.uint64)
        number = {word: i + 1 for i, word in enumerate(sorted(words))}
        self.steps = [step and (number.get(step[0]), step[1]) for step in self.steps]
        self._starts = self._with_skips(starts)
        self._forget()
        n = len(number) + 1
        self.pairs = np.zeros((n, n), bool)  # first two words from which a template can go on
        for a in range(n):
            after = self.step(1, a)
            if after:
                self.pairs[a] = [self.step(after, b) > 0 for b in range(n)]

    def _state(self) -> int:
        self.steps.append(None)
        self.skips.append([])
        return len(self.steps) - 1

    def _compile(self, label: str, template: str) -> Iterator[int]:
        state, opened, at = self._state(), [], 0
        for tag in [*_TAG.finditer(template), None]:
            for word in _hashes(template[at:tag.start() if tag else None]):
                self.steps[state] = (word, state + 1)
                state = self._state()
                yield word
            if tag is None:
                break
            at = tag.end()
            if tag[1] == "beginOptional":
                opened.append(state)
            elif tag[1] == "endOptional":
                self.skips[opened.pop()].append(state)
            else:
                least, most = int(tag[2]), int(tag[3])
                leave = []
                for taken in range(most):
                    if taken >= least:
                        leave.append(state)
                    self.steps[state] = (None, state + 1)
                    state = self._state()
                for early in leave:
                    self.skips[early].append(state)
        if opened:
            raise ValueError(f"an optional region of a {label} template has no end")
        self.ends[state] = label

    def _with_skips(self, states: Iterable[int]) -> frozenset[int]:
        todo, seen = list(states), set()
        while todo:
            state = todo.pop()
            if state not in seen:
                seen.add(state)
                todo += self.skips[state]
        return frozenset(seen)

    def _forget(self) -> None:
        self._sets = [frozenset(), self._starts]  # 0: no template can match any more; 1: the start
        self._numbers = {states: i for i, states in enumerate(self._sets)}
        self._moves: dict[tuple[int, int], int] = {}

    def step(self, now: int, word: int) -> int:
        """The number of the set of states after ``word``."""
        after = self._moves.get((now, word))
        if after is None:
            moved = (self.steps[state] for state in self._sets[now])
            states = self._with_skips(step[1] for step in moved if step and step[0] in (None, word))
            after = self._numbers.setdefault(states, len(self._sets))
            if after == len(self._sets):
                self._sets.append(states)
            self._moves[now, word] = after
        return after

    def accepted(self, now: int) -> set[str]:
        return {self.ends[state] for state in self._sets[now] if state in self.ends}

    def number_words(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)

    def places(self, words: np.ndarray) -> list[tuple[str, int, int]]:
        """Label, first word and length of the longest accepted stretch from each start."""
        if len(self._sets) > MAX_STATES:
            self._forget()
        out = []
        for first in np.flatnonzero(self.pairs[words[:-1], words[1:]]).tolist():
            now, at, end, labels = 1, first, first, set()
            while now and at < len(words):
                for word in words[at:at + 64].tolist():
                    now = self.step(now, word)
                    at += 1
                    if not now:
                        break
                    if self.accepted(now):
                        end, labels = at, self.accepted(now)
            out += [(label, first, end - first) for label in sorted(labels)]
        return out


def _phrase_places(words: np.ndarray, phrase: list[int]) -> np.ndarray:
    n = len(words) - len(phrase) + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    fits = np.ones(n, bool)
    for k, word in enumerate(phrase):
        fits &= words[k:k + n] == np.uint64(word)
    return np.flatnonzero(fits)


def _scan(automaton: TokenAutomaton, phrases: list[tuple[str, list[int]]], words: np.ndarray) -> tuple:
    mentions = [(label, len(phrase), _phrase_places(words, phrase)) for label, phrase in phrases]
    starts = np.concatenate([np.zeros(0, np.int64), *(at for *_, at in mentions)])
    places = automaton.places(automaton.number_words(words)) if len(words) > 1 else []
    named = {label for label, _, at in mentions if len(at)}
    spans = places + [(label, int(first), length) for label, length, at in mentions for first in at]
    edges = np.zeros(len(words) + 1, np.int64)
    for _, first, length in spans:
        edges[first] += 1
        edges[first + length] -= 1
    covered = int(np.count_nonzero(np.cumsum(edges[:-1])))
    return (len(words), len(starts), int(starts.min()) if len(starts) else None, int(starts.max()) if len(starts) else None,
            ",".join(sorted(named)), ",".join(sorted(named | {label for label, *_ in places})),
            covered / len(words) if len(words) else 0.0,
            [{"label": label, "first_word": first, "n_words": length} for label, first, length in places])


def find_licenses(docs: DataFrame, templates: Iterable[tuple[str, str]] = TEMPLATES,
                  phrases: Iterable[tuple[str, str]] = PHRASES) -> DataFrame:
    """Licenses of every document: those named by a phrase and those whose template fits.

    ``n_base``, ``first_word`` and ``last_word`` count and place the phrases,
    ``places`` lists the stretches that templates accept, and ``score`` is the
    share of the document's words that lie in either.  A template needs two
    words at least.  Reads ``doc_id`` and ``text``; a null or empty text has no
    words, labels or places and score 0.  Repeated rows are all returned.
    """
    templates, phrases = list(templates), list(phrases)
    types = docs.sparkSession.createDataFrame([], FOUND).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = TokenAutomaton(templates)
        named = [(label, _hashes(phrase)) for label, phrase in phrases]
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            found = []
            for first, end in stretches(offsets):
                low = offsets[first]
                words, _, at = hash_words(data[low:offsets[end]], offsets[first:end + 1] - low, True, IN_TERM)
                found += [_scan(automaton, named, words[a:b]) for a, b in zip(at[:-1], at[1:])]
            columns = list(zip(*found)) or [()] * (len(types) - 1)
            place = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())])
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(place)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(column, kind) for column, kind in zip(columns, kinds))], names=types.names)

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, types)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses of every document."""
    return find_licenses(read_table(spark, data_dir, "documents"))
