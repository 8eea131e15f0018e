"""Corpus operators against plain versions of the same rules, on rows made up by the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import zstandard

import corpus_pipeline
from stratus.llm import line_chunks, packing, page_text, quality, token_shards, warc

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def removed_lines(texts: dict[int, str], least: int) -> dict[int, set[int]]:
    """Lines (empty ones not counted) in runs of ``least`` words that an earlier place has."""
    lines = {i: [line for line in text.split("\n") if line] for i, text in texts.items()}
    places = defaultdict(set)
    for i, own in lines.items():
        sizes = [len(line.split()) for line in own]
        for a in range(len(own)):
            b = next((b for b in range(a + 1, len(own) + 1) if sum(sizes[a:b]) >= least), None)
            if b:
                places[tuple(own[a:b])].add((i, a))
            b = next((b for b in range(a, -1, -1) if sum(sizes[b:a + 1]) >= least), None)
            if b is not None:
                places[tuple(own[b:a + 1])].add((i, b))
    out = defaultdict(set)
    for run, found in places.items():
        first = min(found)
        for i, a in found - {first}:
            if i != first[0] or a >= first[1] + len(run):
                out[i].update(range(a, a + len(run)))
    return out


def test_passages_are_removed_as_in_a_plain_search(spark):
    g = random.Random(21)
    pool = [" ".join(g.choice("abcdefgh") + str(g.randrange(50)) for _ in range(g.choice((1, 3, 9, 17, 30, 60)))) for _ in range(60)]
    passages = [[g.choice(pool) for _ in range(g.randint(2, 14))] for _ in range(12)]
    texts = {}
    for i in range(150):
        own = []
        for _ in range(g.randint(1, 4)):
            own += g.choice(passages) if g.random() < 0.5 else [f"{g.random()} {g.choice(pool)}"]
            own += [""] * g.randint(0, 2)
        texts[i] = "\n".join(own)
    docs = spark.createDataFrame([(i, text, "x") for i, text in texts.items()], "doc_id long, text string, copy_id string").repartition(7)
    want = removed_lines(texts, line_chunks.MIN_WORDS)
    assert sum(map(len, want.values())) > 200
    for row in line_chunks.remove_repeated_passages(docs).collect():
        lines = [line for line in texts[row.doc_id].split("\n") if line]
        left = [line for k, line in enumerate(lines) if k not in want[row.doc_id]]
        assert [line for line in row.text.split("\n") if line] == left and row.removed_lines == len(want[row.doc_id])
        assert row.copy_id == "x"


def test_a_full_copy_with_blank_lines_goes(spark):
    text = "\n\n \n".join(" ".join(f"w{k}{j}" for j in range(40)) for k in range(3))
    docs = spark.createDataFrame([(1, text), (2, text), (3, "other"), (4, None)], "doc_id long, text string")
    assert sorted(r.doc_id for r in line_chunks.drop_repeated_passages(docs).collect()) == [1, 3, 4]


def test_best_fit_takes_the_tightest_sequence_that_may_take_the_piece():
    g = random.Random(22)
    pieces = sorted(((g.randint(1, 60), g.choice((None, "a", "b", "c", "d")), g.choice((None, 1, 2, 3))) for _ in range(300)), key=lambda x: -x[0])
    got = packing.best_fit(*map(list, zip(*pieces)), 64)
    bins: list[list] = []
    for (length, source, cluster), chosen in zip(pieces, got):
        clash = lambda held: any((source is not None and s == source) or (cluster is not None and c == cluster) for _, s, c in held)
        rooms = {k: 64 - sum(n for n, _, _ in held) for k, held in enumerate(bins)}
        fitting = [room for k, room in rooms.items() if room >= length and not clash(bins[k])]
        if fitting:
            assert rooms[chosen] == min(fitting) and not clash(bins[chosen])
        else:
            assert chosen == len(bins)
            bins.append([])
        bins[chosen].append((length, source, cluster))


def test_quality_counts_and_bands_equal_plain_ones(spark):
    g = random.Random(23)
    noise = lambda n: "".join(chr(g.randrange(33, 1200)) for _ in range(n))
    prose = lambda n: " ".join("".join(g.choice("aeioulnrst") for _ in range(g.randint(2, 9))) for _ in range(n))
    texts = [prose(60), prose(900), prose(700) + noise(2500), "a # b\n\n \na # b\n<é>|  $ a # b", prose(40) + "\n" + prose(3000),
             "same words again " * 900 + prose(900), "\n".join([prose(9)] * 9), noise(9000), "\x1f\x85 word"]
    compressor = zstandard.ZstdCompressor(level=3)
    rows = {r.doc_id: r for r in quality.judge_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) if runs[tuple(words[k:k + 3])] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        row, raw = rows[i], text.encode()
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        ratio = lambda part: len(compressor.compress(part)) / len(part)
        size = quality.CHUNK_BYTES
        chunks = [raw[k:k + size] for k in range(0, len(raw) - size, size)] + [raw[-size:]] if len(raw) > size else []
        bad = sum(not quality.CHUNK_BAND[0] <= ratio(part) <= quality.CHUNK_BAND[1] for part in chunks) / max(1, len(chunks))
        low, high = [band[1:] for band in quality.DOCUMENT_BANDS if len(raw) >= band[0]][-1]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert row.base_failed == failed and row.bad_chunk_share == pytest.approx(bad)
        assert row.kept == (not failed and low <= ratio(raw) <= high and bad <= quality.BAD_CHUNK_SHARE)


def test_shards_hold_every_token_at_its_slot(spark, tmp_path):
    g = random.Random(24)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], token_shards.VOCABULARY)
    texts = [" ".join(g.choice(("word", "été", "Straße", "x1", "\n", "the")) for _ in range(g.randint(0, 200))) for _ in range(60)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    token_shards.write_token_shards(docs, f"{tmp_path}/s", vocabulary, key=9, length=32, shard_slots=100)
    rows = {r.slot: r for r in token_shards.read_token_shards(spark, f"{tmp_path}/s", 32).collect()}
    encoder = token_shards.Encoder(token_shards.read_ranks(vocabulary))
    stream = b"".join(map(encoder.encode, texts))
    total = -(-sum(len(text.encode()) + 1 for text in texts) // 32)
    slots = token_shards.permute(np.arange(-(-len(stream) // 64)), total, 9).tolist()
    assert sorted(slots) == sorted(rows)
    stored = b"".join(rows[slot].tokens for slot in slots)
    assert stored[:len(stream)] == stream and set(np.frombuffer(stored[len(stream):], "<u2")) <= {int.from_bytes(encoder.end, "little")}
    assert all(r.shard == slot // 100 for slot, r in rows.items())
    first = {r.shard: r.first_step for r in token_shards.shard_steps(spark, f"{tmp_path}/s").collect()}
    assert [first[rows[slot].shard] + rows[slot].byte_offset // 64 for slot in sorted(rows)] == list(range(len(rows)))
    assert {i for r in rows.values() for i in r.doc_ids} == {i for i, text in enumerate(texts) if text}


def test_shards_of_documents_without_text(spark, tmp_path):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], token_shards.VOCABULARY)
    for name, docs in (("none", []), ("null", [(1, None)])):
        token_shards.write_token_shards(spark.createDataFrame(docs, "doc_id long, text string"), f"{tmp_path}/{name}", vocabulary)
        assert all(r.doc_ids is not None for r in token_shards.read_token_shards(spark, f"{tmp_path}/{name}").collect())


def test_archives_are_split_at_their_size(spark, tmp_path):
    g = random.Random(27)
    pages = [(i, f"http://a.org/{i}", "".join(chr(g.randrange(33, 1200)) for _ in range(g.choice((0, 50, 3000))))) for i in range(200)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    warc.write_archives(table, f"{tmp_path}/a", archive_bytes=40_000)
    sizes = [os.path.getsize(f"{tmp_path}/a/{name}") for name in os.listdir(f"{tmp_path}/a") if name.startswith("part-")]
    assert len(sizes) > 5 and max(sizes) < 120_000
    largest = {html: i for i, _, html in pages}
    rows = {r.page_id: r for r in warc.read_archives(spark, f"{tmp_path}/a").collect()}
    assert len(rows) == len(pages)
    for i, _, html in pages:
        assert rows[i].payload_bytes == len(html.encode())
        assert rows[i].refers_to == (None if largest[html] == i else largest[html])


def test_page_blocks_keep_all_text():
    text = lambda page: [text for _, text, _ in page_text.page_blocks(page)]
    assert text("<p title=it's>Hello there</p><p>two</p><p title=it's>3</p>") == ["Hello there", "two", "3"]
    assert text("<p>one is 1 < 2 and more") == ["one is 1 < 2 and more"]
    assert text("<p>a<b title='1>2' x=\"'>\">b</b> c <a hr") == ["ab c"]
    assert text("<p>a</p><script>if (1 > 2) x") == ["a"] and text("<p>a</p><!-- > b") == ["a"]


def test_pages_without_marked_parts_lose_their_menus():
    g = random.Random(25)
    line = lambda n: " ".join("".join(g.choice("aeioulnrst") for _ in range(g.randint(2, 9))) for _ in range(n)) + "."
    pages, articles = [], []
    for _ in range(80):
        article = [line(30) for _ in range(5)]
        menu = "".join(f"<li><a href=x>{line(1)}</a></li>" for _ in range(6))
        pages.append(f"<body><div class=menu><ul>{menu}</ul></div><div>{''.join(f'<p>{p}</p>' for p in article)}</div><div class=footer>{line(4)}</div>")
        articles.append("\n".join(article))
    model = page_text.train(pages)
    same = sum(a == b for a, b in zip(page_text.main_texts(pages, model), articles))
    assert same >= 0.9 * len(pages)


def test_pipeline_keeps_one_copy_of_clean_documents(spark, tmp_path):
    g = random.Random(26)
    line = lambda n: " ".join("".join(g.choice("aeioulnrstbcdm") for _ in range(g.randint(2, 9))) for _ in range(n))
    clean = {i: "\n".join(line(20) for _ in range(8)) for i in range(20)}
    item, shared = line(25), line(60)
    near = clean[1].split()  # on a single line, so that no line is repeated
    near[40] = "changed"
    rows = {**clean, 30: clean[0], 31: " ".join(near), 32: f"{line(80)} {item} {line(50)}", 33: "short", 34: "spam " * 400,
            35: f"{line(90)}\n{shared}", 36: f"{line(90)}\n{shared}", 37: None}
    spark.createDataFrame([(i, text, "en", f"s{i % 5}", len(text or "")) for i, text in rows.items()], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, "Yes")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    lengths = Counter()
    for r in packed:
        lengths[r.doc_id] += r.length
    assert set(lengths) == {*clean, 35, 36}
    assert all(lengths[i] == len(text.encode()) + 1 for i, text in clean.items())
    assert lengths[36] < len(rows[36]) - len(shared) + 3
