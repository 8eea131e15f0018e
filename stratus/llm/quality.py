"""Quality rules for documents, with compression ratios as the main evidence.

Repetitive text compresses far better than prose of the same length, and
random strings (encoded binaries, keys, scrambled markup) hardly at all.  Both
limits depend on the length, because a compressor finds more to reuse in a
longer text.  A document longer than a chunk is also judged in chunks, the last
of which ends with it, so it can't hide a repetitive half behind a sound one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from stratus.llm.words import hash_words, stretches, text_bytes
from stratus.sources.tables import read_table

# (bytes from, lowest ratio, highest ratio) of a whole document, by length.
DOCUMENT_BANDS = ((0, 0.35, 1.05), (512, 0.32, 0.90), (1024, 0.28, 0.85), (4096, 0.24, 0.80), (16384, 0.20, 0.78))
CHUNK_BYTES = 4096
CHUNK_BAND = (0.22, 0.80)
# A document goes when more than this share of its chunks lies outside the band.
BAD_CHUNK_SHARE = 0.3
SYMBOLS = b"#*$%&|<>"

REPORT = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, ratio double, bad_chunk_share double")


def _repeated_words(words: np.ndarray) -> int:
    """Number of words that lie in a run of three words found twice or more."""
    if len(words) < 4:
        return 0
    _, ids = np.unique(words, return_inverse=True)
    ids = ids.astype(np.uint64)
    # Pairs are numbered before the third word joins, so the key is exact.
    _, pairs = np.unique(ids[:-1] << np.uint64(32) | ids[1:], return_inverse=True)
    keys = pairs[:-1].astype(np.uint64) << np.uint64(32) | ids[2:]
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    again = np.flatnonzero(counts[inverse] > 1)
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[again + k] = True
    return int(covered.sum())


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def compression_verdict(text: bytes, compressor: zstandard.ZstdCompressor) -> tuple[bool, float, float]:
    """Whether a text lies in its bands, its ratio, and the share of chunks outside theirs."""
    if not text:
        return False, 0.0, 0.0
    ratio = len(compressor.compress(text)) / len(text)
    low, high = next(band[1:] for band in reversed(DOCUMENT_BANDS) if len(text) >= band[0])
    starts = [*range(0, len(text) - CHUNK_BYTES, CHUNK_BYTES), len(text) - CHUNK_BYTES] if len(text) > CHUNK_BYTES else []
    chunks = [len(compressor.compress(text[k:k + CHUNK_BYTES])) / CHUNK_BYTES for k in starts]
    bad = sum(not CHUNK_BAND[0] <= x <= CHUNK_BAND[1] for x in chunks) / max(1, len(chunks))
    return low <= ratio <= high and bad <= BAD_CHUNK_SHARE, ratio, bad


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(level=3)
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        columns: list[list] = [[] for _ in range(9)]
        for first, end in stretches(offsets):
            low = offsets[first]
            part, own = data[low:offsets[end]], offsets[first:end + 1] - low
            words, _, at = hash_words(part, own)
            for i in range(end - first):
                text, n = part[own[i]:own[i + 1]].tobytes(), int(at[i + 1] - at[i])
                repeated = _repeated_words(words[at[i]:at[i + 1]])
                failed = n < 50 or 100 * repeated > 50 * n
                within, ratio, bad = compression_verdict(text, compressor)
                letters = len(text.decode("utf-8", "replace")) - sum(map(text.count, b" \t\n\x0b\x0c\r"))
                for column, value in zip(columns, (n, letters, sum(map(text.count, SYMBOLS)), _repeated_lines(text),
                                                   repeated, failed, within and not failed, ratio, bad)):
                    column.append(value)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *map(pa.array, columns, [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64()] * 2)],
            names=[field.split()[0] for field in REPORT.split(", ")])


def judge_documents(docs: DataFrame) -> DataFrame:
    """One row per document with its counts and whether it is kept.

    Only ``doc_id`` and ``text`` are read; other columns may have any name.
    Null and empty texts have zero counts and are rejected as too short.
    Repeated rows are judged alike, and a null ``doc_id`` stays null.
    """
    rows = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    return rows.mapInArrow(_judge, REPORT)


def keep_sound_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns.

    The verdict is made from each row's own text, so rows with equal or null
    ids are told apart.
    """
    columns = docs.columns

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pa.nulls(batch.num_rows, pa.int64())
            pair = pa.RecordBatch.from_arrays([ids, batch.column(columns.index("text"))], names=["doc_id", "text"])
            yield batch.filter(next(_judge(iter([pair]))).column(7))

    return docs.mapInArrow(passing, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_documents(read_table(spark, data_dir, "documents"))
