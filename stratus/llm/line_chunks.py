"""Removal of passages that repeat across documents, by chunks of lines.

Lines are hashed, and the least hash within a window of a few words marks where a
chunk begins.  Such boundaries depend on the lines around them only, so a passage
is cut alike wherever it stands, and every passage that is long enough holds a
whole chunk.  Chunks found at more than one place tell where to look closer.

There, runs of lines with enough words are compared across documents: one from
every line onwards and one back from every line, so each line of a repeated
passage lies in a run that is wholly inside it.  Of a run found more than once the
first copy (smallest ``doc_id``, then position) stays.  The other copies are laid
beside the first and compared byte by byte, line by line; what is equal and long
enough is removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.words import IN_LINE, hash_words, mix, stretches, text_bytes
from stratus.session import run_folder
from stratus.sources.tables import read_table

MIN_WORDS = 50
# A passage of MIN_WORDS holds a whole chunk, as a chunk and what comes before it span under three windows.
WINDOW_WORDS = 16

_ODD = 0x9E3779B97F4A7C15


def chunk_starts(lines: np.ndarray, before: np.ndarray, last: np.ndarray) -> np.ndarray:
    """For each line the line with the least hash in the window that begins with it.

    ``before`` counts the words before each line and ``last`` is the end of each
    line's text.  A window has the lines that begin within ``WINDOW_WORDS``.
    """
    number = np.arange(len(lines))
    end = np.minimum(np.searchsorted(before[:-1], before[:-1] + WINDOW_WORDS), last)
    chosen, least = number.copy(), lines.copy()
    for k in range(1, WINDOW_WORDS):
        inside = np.flatnonzero(number + k < end)
        lower = inside[lines[inside + k] < least[inside]]
        chosen[lower], least[lower] = lower + k, lines[lower + k]
    return chosen


def line_runs(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Runs of lines with enough words, each with a content-defined chunk inside it.

    ``text``, ``line`` and ``lines`` tell where a run is and ``run`` is its hash;
    ``chunk`` and ``chunk_line`` are those of its chunk.  Lines are counted
    without empty ones.
    """
    lines, starts, at = hash_words(data, offsets, runs=IN_LINE)
    _, word_starts, _ = hash_words(data, offsets)
    before = np.searchsorted(word_starts, np.append(starts, len(data)))
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(at))
    last = at[owner + 1]
    # Where the run from each line ends and the run to each line starts, and whether the text goes so far.
    number = np.arange(len(lines))
    end = np.searchsorted(before, before[:-1] + MIN_WORDS)
    start = np.searchsorted(before, before[1:] - MIN_WORDS, "right") - 1
    onward = end <= last
    back = (start >= at[owner]) & (end[start] != number + 1)  # the others are runs from a line too
    start, end = np.append(number[onward], start[back]), np.append(end[onward], number[back] + 1)
    # A prefix sum gives the hash of any lines in a row by one subtraction.
    powers, inverse = (np.multiply.accumulate(np.append(np.uint64(1), np.full(len(lines), np.uint64(base))))
                       for base in (_ODD, pow(_ODD, -1, 1 << 64)))
    total = np.concatenate(([np.uint64(0)], np.cumsum(mix(lines) * powers[:-1])))
    hashed = lambda low, high: mix((total[high] - total[low]) * inverse[low] + (high - low).astype(np.uint64))
    chosen = chunk_starts(lines, before, last)
    cuts = np.append(np.unique(chosen), len(lines))
    first = chosen[start]
    # A line as long as a window is a chunk by itself; others run on to the next boundary.
    long = before[first + 1] - before[first] >= WINDOW_WORDS
    until = np.where(long, first + 1, np.minimum(cuts[np.searchsorted(cuts, first, "right")], last[first]))
    return {"text": owner[start], "line": start - at[owner[start]], "lines": end - start, "run": hashed(start, end),
            "chunk": hashed(first, until), "chunk_line": first - at[owner[first]]}


RUNS = "doc_id long, line int, lines int, run long, chunk long, chunk_line int"


def _run_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        for first, end in stretches(offsets):
            found = line_runs(data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0).take(pa.array(found["text"] + first)),
                **{name: pa.array(found[name].astype(np.int32)) for name in ("line", "lines")},
                **{name: pa.array(found[name].view(np.int64)) for name in ("run", "chunk")},
                "chunk_line": pa.array(found["chunk_line"].astype(np.int32))})


def _lines(text: bytes) -> list[bytes]:
    return [line for line in text.split(b"\n") if line]


def _cut_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The wanted stretches of lines of each kept document."""
    for batch in batches:
        rows: list[tuple] = []
        for text, wanted in zip(batch.column(0), batch.column(1)):
            lines = _lines(text.as_py().encode())
            for x in wanted.as_py():
                part = lines[x["low"] - x["shift"]:x["high"] - x["shift"]]
                rows.append((x["doc_id"], x["low"], b"\n".join(part)))
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.binary()))],
                                         names=["doc_id", "line", "original"])


def without_copied_lines(text: bytes, regions: list[tuple[int, bytes]]) -> tuple[bytes, int, int]:
    """A text without the lines equal to those laid beside it; removed lines and words.

    Each region has the line at which it is laid and its own lines.  Only runs
    of equal lines with at least ``MIN_WORDS`` words go.
    """
    lines = text.split(b"\n")
    filled = [i for i, line in enumerate(lines) if line]
    gone: set[int] = set()
    for start, original in regions:
        run: list[int] = []
        for k, other in enumerate([*original.split(b"\n"), None], start):
            if other is not None and 0 <= k < len(filled) and lines[filled[k]] == other:
                run.append(filled[k])
                continue
            if sum(len(lines[i].split()) for i in run) >= MIN_WORDS:
                gone.update(run)
            run = []
    rest = b"\n".join(line for i, line in enumerate(lines) if i not in gone)
    return rest, len(gone), sum(len(lines[i].split()) for i in gone)


def _clean(names: list[str]):
    at, regions = names.index("text"), names.index("copied_regions")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lines, words = [], [], []
            for text, copied in zip(batch.column(at), batch.column(regions)):
                if not copied.is_valid or not text.is_valid:
                    texts.append(text.as_py())
                    lines.append(0)
                    words.append(0)
                    continue
                rest, n_lines, n_words = without_copied_lines(text.as_py().encode(), [(x["line"], x["original"]) for x in copied.as_py()])
                texts.append(rest.decode())
                lines.append(n_lines)
                words.append(n_words)
            columns = [pa.array(texts, pa.string()) if i == at else column for i, column in enumerate(batch.columns) if i != regions]
            kept = [name for name in names if name != "copied_regions"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(lines, pa.int32()), pa.array(words, pa.int32())],
                                             names=[*kept, "removed_lines", "removed_words"])
    return run


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with shortened texts, and how many lines and words each lost.

    Null and empty texts stay as they are, and so do rows without ``doc_id``.
    Rows repeated with the same ``doc_id`` are one document and don't count as
    copies of each other.  An input column must not be called
    ``removed_lines``, ``removed_words`` or ``copied_regions``; those are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("removed_lines", "removed_words", "copied_regions")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null")
    folder = run_folder(spark, "line-chunks")
    texts.mapInArrow(_run_rows, RUNS).write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")
    place = F.struct("doc_id", "chunk_line")
    repeated = runs.groupBy("chunk").agg(F.min(place).alias("low"), F.max(place).alias("high")).filter("low < high").select("chunk")
    near = runs.join(repeated, "chunk", "left_semi").select("doc_id", "line", "lines", "run")
    near.write.parquet(f"{folder}/near")
    near = spark.read.parquet(f"{folder}/near")
    first = (near.groupBy("run").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "line")).alias("first"))
             .filter("n > 1").select("run", F.col("first.doc_id").alias("first_id"), F.col("first.line").alias("first_line")))
    # Runs that stand in the same place beside the same original are one region.
    # What overlaps the first copy is part of it.
    regions = (near.join(first, "run").filter("doc_id <> first_id or line >= first_line + lines")
               .groupBy("doc_id", "first_id", (F.col("line") - F.col("first_line")).alias("shift"))
               .agg(F.min("line").alias("low"), F.max(F.col("line") + F.col("lines")).alias("high")))
    regions.write.parquet(f"{folder}/regions")
    regions = spark.read.parquet(f"{folder}/regions")
    # What is equal for several documents is asked of the original in parts, so
    # that a passage found everywhere doesn't make one huge list.
    asked = (regions.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(64))).groupBy("first_id", "part")
             .agg(F.collect_list(F.struct("doc_id", "shift", "low", "high")).alias("wanted")).drop("part"))
    originals = (texts.join(asked.hint("merge"), F.col("doc_id") == F.col("first_id")).select("text", "wanted")
                 .mapInArrow(_cut_regions, "doc_id long, line int, original binary"))
    laid = originals.groupBy(F.col("doc_id").alias("copy_id")).agg(F.collect_list(F.struct("line", "original")).alias("copied_regions"))
    joined = docs.join(laid.hint("merge"), docs["doc_id"] == laid["copy_id"], "left").drop(laid["copy_id"])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return joined.mapInArrow(_clean(joined.columns), f"{schema}, removed_lines int, removed_words int")


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """The documents without repeated passages.

    A document of which no word is left goes, as its whole text is in others.
    """
    some_word = F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return remove_repeated_passages(docs).filter((F.col("removed_lines") == 0) | some_word).select(docs.columns)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without passages that an earlier document has."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select("doc_id", "removed_lines", "removed_words", "text")
