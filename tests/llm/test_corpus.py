"""Corpus operators on small made-up rows, against plain versions of each."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import numpy as np
import pytest

import corpus_pipeline
from stratus.llm import (contamination, line_chunks, near_duplicates, packing, page_text, quality,
                         token_shards, toxicity, urls, warc)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, kept string"


def sentence(generator: random.Random, n: int) -> str:
    return " ".join("".join(generator.choice("abcdefghij") for _ in range(generator.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with copies, a shared passage, odd rows and a column named like a result's."""
    g = random.Random(5)
    base = [sentence(g, 120) for _ in range(12)]
    passage = sentence(g, 60)
    near = base[0].split()
    near[50] = "changed"
    texts = [*base, base[0], " ".join(near), f"{sentence(g, 70)}\n{passage}\n{sentence(g, 30)}", f"{sentence(g, 90)}\n{passage}",
             None, "", "two words", "x " * 30_000]
    return spark.createDataFrame([(i, t, None, "hot" if i % 3 else None, None, "?") for i, t in enumerate(texts)], SCHEMA)


def test_quality_counts(docs):
    rows = {r.doc_id: r for r in quality.judge_documents(docs).collect()}
    assert rows[0].n_words == 120 and rows[0].kept and not rows[0].base_failed
    assert (rows[16].n_words, rows[17].n_words, rows[18].kept) == (0, 0, False)
    assert rows[19].n_repeat_words == 30_000 and rows[19].word_chars == 30_000 and not rows[19].kept
    assert quality.keep_sound_documents(docs).columns == docs.columns
    assert quality.judge_documents(docs.limit(0)).count() == 0


def test_repeated_words_match_a_plain_count():
    g = random.Random(1)
    for _ in range(50):
        words = [g.randrange(4) for _ in range(g.randrange(1, 30))]
        runs = list(zip(words, words[1:], words[2:]))
        covered = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(3)}
        assert quality._repeated_words(np.array(words, np.uint64)) == len(covered)


def test_a_shared_passage_stays_once(docs):
    rows = {r.doc_id: r for r in line_chunks.remove_repeated_passages(docs).collect()}
    assert rows[14].removed_words == 0 and rows[15].removed_words == 60
    assert rows[12].text == "" and rows[0].removed_lines == 0 and rows[16].text is None


def test_passages_of_several_short_lines_go_whole(spark):
    g = random.Random(6)
    shapes = [(25, 25, 3), (49, 1), (1, 49), (20, 20, 20), (10, 10, 10, 10, 10), (2, 50), (50, *[2] * 20), (*[1] * 50,)]
    rows, expected = [], {}
    for k, shape in enumerate(shapes * 5):
        passage = "\n".join(sentence(g, n) for n in shape)
        rows += [(2 * k, f"{sentence(g, 9)}\n{passage}\n{sentence(g, 30)}"), (2 * k + 1, f"{sentence(g, 30)}\n\n{passage}\nend")]
        expected |= {2 * k: 0, 2 * k + 1: len(shape)}
    # Too short to go, and a text that repeats within itself: its first 50 words stay.
    short, again = "\n".join(sentence(g, n) for n in (25, 24)), sentence(g, 25)
    rows += [(900, short), (901, short), (902, "\n".join([again] * 6))]
    expected |= {900: 0, 901: 0, 902: 4}
    out = line_chunks.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.removed_lines for r in out} == expected


def test_near_duplicates_match_full_sets(docs):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[k:k + 5]) for k in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}
    sets = {r.doc_id: shingles(r.text) for r in docs.collect()}
    rows = {r.doc_id: r for r in near_duplicates.group_near_duplicates(docs).collect()}
    for i, own in sets.items():
        alike = [k for k, other in sets.items() if k == i or own and 100 * len(own & other) >= 75 * len(own | other)]
        assert (rows[i].n_shingles, rows[i].component_id, rows[i].kept) == (len(own), min(alike), min(alike) == i)


def test_packing_keeps_sources_and_copies_apart(docs):
    rows = packing.pack_documents(docs, capacity=4096).collect()
    sources = {r.doc_id: r.source for r in docs.collect()}
    sizes = {r.doc_id: len(r.text.encode()) + 1 for r in docs.collect() if r.text}
    packed, bins = {}, {}
    for r in rows:
        packed[r.doc_id] = packed.get(r.doc_id, 0) + r.length
        bins.setdefault(r.bin_id, []).append(r)
    assert packed == sizes
    for held in bins.values():
        named = [sources[r.doc_id] for r in held if sources[r.doc_id]]
        assert sum(r.length for r in held) <= 4096 and len(named) == len(set(named))


def test_benchmark_items_are_found_also_paraphrased(spark, docs):
    g = random.Random(9)
    text = docs.filter("doc_id = 3").first().text.split()
    item = text[20:50]
    item[7] = item[19] = "other"
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, sentence(g, 30)), (3, None), (4, "too short")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in contamination.find_contamination(docs, benchmark).collect()] == [(3, 1)]


def test_benchmark_items_are_found_in_capitals(spark):
    g = random.Random(10)
    item = " ".join(sentence(g, 1) + g.choice(("é", "ñ", "è", "ß")) for _ in range(20))
    docs = spark.createDataFrame([(k, f"{sentence(g, 40)} {text} {sentence(g, 40)}") for k, text in enumerate((item, item.upper(), ""))], "doc_id long, text string")
    found = contamination.find_contamination(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.common_share) for r in found) == [(0, 1.0), (1, 1.0)]


def test_short_and_long_items_are_found_in_a_large_corpus(spark):
    g = random.Random(11)
    common, few, long = (sentence(g, n).split() for n in (8, 3, 400))
    changed = [*common[:3], "other", *common[4:]]
    reworded = [word if k % 10 else "other" for k, word in enumerate(long)]
    parts = [common, changed, few, long, few[::-1]]
    rows = [(k, f"{sentence(g, 50)} {' '.join(part)} {sentence(g, 50)}") for k, part in enumerate(parts)]
    # The words of the first item are common, but never stand together.
    rows += [(k, f"{common[k % 8]} {sentence(g, 3)} {common[k // 8 % 8]}") for k in range(10, 3000)]
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate((common, few, reworded))], "item_id long, text string")
    found = contamination.find_contamination(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 0), (1, 0), (2, 1), (3, 2)]


@pytest.fixture
def large_corpus(spark):
    """Documents of which eight have a reworded item each, and the items."""
    g = random.Random(14)
    items = [sentence(g, 20).split() for _ in range(8)]
    reworded = [(k, " ".join([*item[:9], "other", *item[10:]])) for k, item in enumerate(items)]
    docs = spark.range(100, 45_000).selectExpr("id AS doc_id", "concat('filler ', id) AS text")
    return (docs.union(spark.createDataFrame(reworded, "doc_id long, text string")),
            spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string"))


def test_reworded_items_are_found_where_a_large_corpus_has_them_once(large_corpus):
    found = contamination.find_contamination(*large_corpus).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(k, k) for k in range(8)]


def test_documents_with_reworded_items_are_removed_from_a_large_corpus(spark, large_corpus, tmp_path):
    docs, benchmark = large_corpus
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    left = dict(corpus_pipeline.STAGES)["decontamination"](spark, docs, str(tmp_path))
    assert left.selectExpr("count(*)", "min(doc_id)").first() == (44_900, 100)


def test_common_length():
    assert contamination.common_length([1, 2, 3, 4], [2, 9, 4, 1]) == 2
    assert contamination.common_length([1, 1, 2], [1, 2, 1]) == 2


def test_token_shards_round_trip(spark, docs, tmp_path):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], token_shards.VOCABULARY)
    token_shards.write_token_shards(docs, f"{tmp_path}/shards", vocabulary, key=4, length=64, shard_slots=300)
    rows = {r.slot: r for r in token_shards.read_token_shards(spark, f"{tmp_path}/shards", 64).collect()}
    encoder = token_shards.Encoder(token_shards.read_ranks(vocabulary))
    texts = [r.text for r in docs.collect() if r.text]
    stored = sorted(r.tokens for r in rows.values())
    assert sum(len(tokens) for tokens in stored) >= sum(len(encoder.encode(text)) for text in texts)
    assert {i for r in rows.values() for i in r.doc_ids} == {r.doc_id for r in docs.collect() if r.text}


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000])
def test_permutation_reaches_every_slot_once(size):
    assert sorted(token_shards.permute(np.arange(size), size, 5).tolist()) == list(range(size))


def test_archives_round_trip(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a", "x" * 50), (2, None, "x" * 50), (3, "http://a b\r\n", None), (4, "u", "é")], "page_id long, url string, html string")
    warc.write_archives(pages, f"{tmp_path}/warc")
    rows = {r.page_id: r for r in warc.read_archives(spark, f"{tmp_path}/warc").collect()}
    assert (rows[1].record_type, rows[1].refers_to, rows[2].record_type, rows[3].payload_bytes) == ("revisit", 2, "response", 0)
    assert rows[4].payload_digest == base64.b32encode(hashlib.sha1("é".encode()).digest()).decode()


def test_url_rules_match_a_plain_search(spark):
    hosts, paths = ("org", "example.org", "www.Example.org", "a.com", "xcom", "net"), ("", "/", "/es/1", "/en/15", "/fr/", "/de/x?q=/fr/")
    pages = [(i, f"http://{h}{p}") for i, (h, p) in enumerate((h, p) for h in hosts for p in paths)] + [(98, None), (99, "no address")]
    out = urls.judge_addresses(spark.createDataFrame(pages, "page_id long, url string"), urls.rule_table(spark, urls.RULES)).collect()
    assert len(out) == len(pages)
    for r in out:
        fits = [(len(rule), rule, verdict) for verdict, rule in urls.RULES for host, path in [urls.split_rule(rule)]
                if (r.host == host or r.host.endswith(f".{host}")) and r.path.startswith(path)]
        assert (r.rule, r.verdict) == (max(fits)[1:] if fits else (None, "allow"))


def test_toxicity_generalises_to_spellings():
    g = random.Random(2)
    # Made-up sentences; the toxic ones have one of three made-up insults.
    texts = [f"{sentence(g, 30)} {g.choice(['zorkwit', 'plumox', 'vexnard']) if k % 4 == 0 else sentence(g, 1)} {sentence(g, 20)}" for k in range(400)]
    model = toxicity.train(texts[:300], [k % 4 == 0 for k in range(300)])

    def score(text):
        raw = f" {text}".encode()
        return model.probabilities(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]))[0]
    assert np.mean([(score(text) >= toxicity.THRESHOLD) == (k % 4 == 0) for k, text in enumerate(texts[300:], 300)]) > 0.95
    assert min(map(score, ("you z.o.r.k.w.i.t", "you p l u m o x"))) >= toxicity.THRESHOLD > score("")


@pytest.mark.parametrize("body", ["<body><p>One</p><p>Two", "<p>One<p>Two", "One<p>Two", "<b>One</b><div>Two</div>", "</head><body>One<p>Two"])
def test_a_head_may_lack_its_end_tag(body):
    page = f"<html><head><meta charset=utf-8><title>t</title>\n<noscript>n</noscript><script>s</script>{body}"
    assert [(text, "head" in names) for names, text, _ in page_text.page_blocks(page)] == [("One", False), ("Two", False)]


def test_page_text_keeps_the_article():
    g = random.Random(3)
    page = lambda: (f"<html><head><title>t</title><script>var a='</p>'</script></head><body><nav><li>{sentence(g, 1)}</li></nav><article><h1>{sentence(g, 5)}</h1>"
                    f"<p>{sentence(g, 40)} &amp; more<p>{sentence(g, 9)}.</article><footer>&copy; {sentence(g, 4)}</footer></body></html>")
    model = page_text.train([page() for _ in range(120)])
    for text in page_text.main_texts([page() for _ in range(20)], model):
        assert text.count("\n") == 2 and " & more" in text and "©" not in text
    assert page_text.main_texts(["", "<p>"], model) == ["", ""]


def test_documents_are_removed_for_long_items_only(spark):
    g = random.Random(12)
    item = sentence(g, 20)
    texts = [f"{sentence(g, 30)} {item}", f"Yes, {sentence(g, 30)}", "yes", f"{sentence(g, 30)} {item}", None, sentence(g, 30)]
    rows = [(None if k in (3, 4) else 7, text, k) for k, text in enumerate(texts)]
    left = contamination.drop_contaminated(spark.createDataFrame(rows, "doc_id long, text string, _text int"),
                                           spark.createDataFrame([(1, item), (2, "Yes")], "item_id long, text string"))
    assert sorted(r[2] for r in left.collect()) == [1, 2, 4, 5] and left.columns == ["doc_id", "text", "_text"]


def test_items_are_searched_in_a_space_of_the_corpus(spark):
    """Words that stand together in the corpus count as alike: a passage is near an item of other words."""
    g = random.Random(13)
    topics = [sentence(g, 12).split() for _ in range(4)]
    corpus = [" ".join(g.choice(topics[k % 4]) for _ in range(30)) for k in range(400)]
    items = contamination.Items([0], [contamination.hash_words(np.frombuffer(t.encode(), np.uint8), np.array([0, len(t)]))[0]
                                      for t in [" ".join(sum(topics, []))]])
    items.weigh({k: 100 for k in range(len(items.terms))}, 400)
    words = lambda text: items.find(contamination.hash_words(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)]))[0])
    counts = np.array([np.bincount(words(text), minlength=len(items.terms) + 1)[:-1] for text in corpus], float)
    items.span((counts.T @ (counts @ np.random.default_rng(0).normal(size=(len(items.terms), 4)))).astype(np.float32))
    place = lambda text: contamination._unit((np.bincount(words(text), minlength=len(items.terms) + 1)[:-1] * items.weights @ items.axes)[None])[0]
    halves = [(" ".join(topic[:6]), " ".join(topic[6:])) for topic in topics]
    assert all(place(a) @ place(b) > 0.9 for a, b in halves)
    assert all(abs(place(halves[i][0]) @ place(halves[j][1])) < 0.5 for i in range(4) for j in range(4) if i != j)
