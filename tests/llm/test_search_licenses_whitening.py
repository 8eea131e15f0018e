"""License scan, ranked search and whitening against plain versions; all rows are made up."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from stratus.llm.bidiagonal import right_singular_vectors
from stratus.llm.lexical_search import search_documents
from stratus.llm.license_texts import TEMPLATES
from stratus.llm.licenses import TokenAutomaton, find_licenses
from stratus.llm.whitening import fit_whitening, whiten

DOCS = "doc_id long, text string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def licenses(spark, *texts, **options):
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], DOCS + ", score string")
    return [row for row in find_licenses(docs, **options).orderBy("doc_id").collect()]


def test_whole_license_text_with_other_holder_is_found(spark):
    text = next(template for label, template in TEMPLATES if label == "mit")
    full = re.sub("<<beginOptional>>.*?<<endOptional>>", "", text.replace('<<var words="1-20">>', "JANE DOE AND SONS"))
    changed = full.replace("without restriction", "with restriction")
    found = licenses(spark, f"Some code.\n{full}\nMore code.", changed)
    assert [row.labels for row in found] == ["mit", ""]
    assert found[0].base_labels == "" and 0.9 < found[0].score < 1
    assert found[0].places[0].first_word == 2


def test_longest_template_from_one_place_counts(spark):
    found = licenses(spark, "Licensed under CC BY-NC 4.0.", "Licensed under CC BY 4.0.", "licensed under the Apache License, Version 2.0")
    assert [row.labels for row in found] == ["cc-by-nc", "cc-by", "apache"]
    assert found[2].n_base == 1 and found[2].first_word == 3 and found[2].score == 1


def test_phrases_are_counted_at_all_places(spark):
    row, none, empty = licenses(spark, "MIT\nLicense, mit-license and the mit licenses. General Public License", None, "")
    assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (11, 3, 0, 8, "gpl,mit")
    for other in (none, empty):
        assert (other.n_words, other.n_base, other.first_word, other.labels, other.score, other.places) == (0, 0, None, "", 0, [])


def test_regions_of_a_template():
    automaton = TokenAutomaton([("x", 'one two <<beginOptional>>or <<var words="1-2">><<endOptional>> three')])

    def accepts(text):
        from stratus.llm.licenses import _hashes
        words = automaton.number_words(np.array(_hashes(text), np.uint64))
        return [(first, length) for _, first, length in automaton.places(words)]

    assert accepts("one two three") == [(0, 3)]
    assert accepts("so one two or any three") == [(1, 5)]
    assert accepts("one two or any thing three") == [(0, 6)]
    assert accepts("one two or three") == []
    assert accepts("one two or any other thing three") == []


def ranked(docs, items, top):
    """The search rule for one text at a time."""
    words = [(doc_id, TERM.findall((text or "").lower())) for doc_id, text in docs]
    n, total = sum(bool(own) for _, own in words), sum(len(own) for _, own in words)
    holders = Counter(term for _, own in words for term in set(own))
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, own in words:
            times, norm = Counter(own), 75 + 25 * len(own) * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[term] + 1)))
                        * (10 ** 9 * times[term] // (1000 * times[term] + 12 * norm)) for term in TERM.findall(text.lower()))
            if score:
                scores.append((-score, doc_id))
        out += [(item_id, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top])]
    return out


def test_search_equals_plain_ranking(spark):
    random = np.random.default_rng(3)
    vocabulary = [f"w{k}" for k in range(60)] + ["été", "x1"]
    chance = 1 / np.arange(1, 63)
    text = lambda n: " ".join(random.choice(vocabulary, n, p=chance / chance.sum()))
    docs = [(i * 7 % 400, text(int(random.integers(1, 60)))) for i in range(400)]
    docs += [(1000 + i, "w5 w5 x1") for i in range(30)] + [(2000, None), (2001, "..."), (2002, "W5, w5! X1")]
    items = [(i, text(12)) for i in range(25)] + [(100, "w5 w5 x1"), (101, "absent words"), (102, "été w1_w2")]
    found = search_documents(spark.createDataFrame(docs, DOCS).repartition(5),
                             spark.createDataFrame(items, "item_id long, text string"), top=7)
    assert sorted(map(tuple, found.collect())) == sorted(ranked(docs, items, 7))


def test_search_without_documents_or_items(spark):
    docs, items = spark.createDataFrame([(1, "a b")], DOCS), spark.createDataFrame([(1, None), (2, "")], "item_id long, text string")
    assert search_documents(docs, items).count() == 0
    assert search_documents(docs.limit(0), spark.createDataFrame([(1, "a")], "item_id long, text string")).count() == 0


@pytest.mark.parametrize("matrix", [
    np.random.default_rng(0).standard_normal((90, 30)), np.eye(12), np.diag([3.0, 1, 2, 2, 0, 0]),
    np.random.default_rng(1).standard_normal((90, 10)) * 10.0 ** -np.arange(10),
    np.hstack([np.random.default_rng(2).standard_normal((50, 6))] * 2)], ids=["plain", "equal", "split", "graded", "half rank"])
def test_singular_vectors(matrix):
    values, vectors = right_singular_vectors(np.linalg.qr(matrix, mode="r"), 8)
    expected = np.linalg.svd(matrix, compute_uv=False) ** 2
    np.testing.assert_allclose(values, expected, atol=1e-13 * expected[0])
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(vectors.shape[1]), atol=1e-12)
    np.testing.assert_allclose(matrix.T @ (matrix @ vectors), vectors * values[:vectors.shape[1]], atol=1e-12 * expected[0])


def vectors_table(spark, vectors):
    return spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, n int")


def test_whitened_vectors_are_uncorrelated(spark):
    data = np.random.default_rng(4).standard_normal((600, 5)) @ np.random.default_rng(5).standard_normal((5, 5))
    rows = data.tolist() + [data[0].tolist()] * 50 + [None, [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [1.0, 2.0]]
    out = whiten(vectors_table(spark, rows).repartition(40), 3).toPandas()
    assert sorted(set(out.vec_id)) == list(range(650)) and set(out.n) == {600}
    grid = np.floor(data.astype(np.float32).astype(float) * 64).astype(int)
    deviation = ((600 * grid - grid.sum(axis=0)) ** 2).sum(axis=1)
    wide = out.pivot(index="vec_id", columns="component", values="whitened").to_numpy()[:600]
    np.testing.assert_allclose(np.cov(wide.T, bias=True), np.eye(3), atol=1e-9)
    assert out.drop_duplicates("vec_id").set_index("vec_id").deviation.sort_index()[:600].tolist() == deviation.tolist()
    share = np.linalg.eigvalsh(np.cov(grid.T, bias=True))[::-1]
    np.testing.assert_allclose(sorted(set(out.explained), reverse=True), share[:3] / share.sum(), rtol=1e-9)
    assert out.identity_error.max() < 1e-9


def test_vectors_without_variance(spark):
    assert whiten(vectors_table(spark, [[1.0, 2.0]] * 3)).count() == 0
    assert fit_whitening(vectors_table(spark, [None, []])) is None
    assert set(r.component for r in whiten(vectors_table(spark, [[1.0, 5.0], [2.0, 5.0]])).collect()) == {1}
