"""Token ids in training order: shuffled sequences in files of a fixed stride.

All tokens are cut into sequences of equal length, and every sequence gets a
slot in the training order.  The order is a keyed permutation that can be
computed for any sequence by itself: a Feistel network over the next even
power of two, repeated while the result lies beyond the range.  No sort of the
corpus and no table of random numbers is needed.

How many tokens a text has is known only after it is encoded, but never more
than it has bytes.  So each input partition gets as many numbers as its bytes
could fill; numbers left over leave gaps between slots, and the files have none.
Texts are encoded once and move once, to the shard of their slot.

A shard file has:

* its sequences in slot order, as unsigned 16-bit little-endian ids;
* an index (Zstandard) with the slot and the documents of each sequence;
* the number of sequences and the size of the index, 8 bytes each, and the
  line feed that Spark's text writer adds.

A reader that stops at sequence ``k`` of a shard resumes at byte ``k * stride``.
File names tell how many sequences a shard has, so ``shard_steps`` can say in
which shard any training step starts without opening a file.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.llm.words import mix
from stratus.session import run_folder
from stratus.sources.tables import read_table

SEQUENCE_TOKENS = 1024
# Slots of a shard; its file has at most so many sequences.
SHARD_SLOTS = 8192
ROUNDS = 4
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# The public split pattern that belongs to these rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def permute(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """The slots of sequences ``index`` in an order of ``size`` that ``key`` chooses."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    low, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(key % (1 << 64)))

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> shift, x & low
        for k in keys:
            left, right = right, left ^ (mix(right ^ k) & low)
        return left << shift | right

    out = once(index.astype(np.uint64))
    while (beyond := out >= size).any():
        out[beyond] = once(out[beyond])
    return out.astype(np.int64)


class Encoder:
    """Byte-pair encoding of texts to 16-bit ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.end = np.array([len(ranks)], np.uint16).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text and its end mark; nothing for an empty text."""
        return self.encoding.encode_to_numpy(text).astype(np.uint16).tobytes() + self.end if text else b""


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _deal(ranks, first: dict[int, int], total: int, key: int, length: int, shard_slots: int) -> Callable:
    """The sequences of a partition with their shards, slots and documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        encoder, compressor = Encoder(ranks.value), zstandard.ZstdCompressor(level=1)
        at, end = first.get(part, (0, 0))
        tokens, ends, ids = bytearray(), [], []  # the stream not yet cut, and where each document ends in it

        def rows(full: int) -> pa.RecordBatch:
            nonlocal at, tokens, ends, ids
            if at + full > end:
                raise RuntimeError("the documents were read in other partitions the second time; give a written table")
            view, stride = memoryview(tokens), 2 * length
            cut = [compressor.compress(view[k * stride:(k + 1) * stride]) for k in range(full)]
            slots = permute(np.arange(at, at + full), total, key)
            edges = np.arange(full + 1) * stride
            low, high = np.searchsorted(ends, edges[:-1], "right"), np.searchsorted(ends, edges[1:], "left")
            held = [ids[a:b + 1] for a, b in zip(low.tolist(), high.tolist())]
            out = pa.RecordBatch.from_arrays(
                [pa.array((slots // shard_slots).astype(np.int32)), pa.array(slots), pa.array(cut, pa.binary()), pa.array(held, pa.list_(pa.int64()))],
                names=["shard", "slot", "tokens", "doc_ids"])
            view.release()
            done = int(np.searchsorted(ends, full * stride, "right"))
            at, tokens, ends, ids = at + full, tokens[full * stride:], [x - full * stride for x in ends[done:]], ids[done:]
            return out

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if not (own := encoder.encode(text.as_py())):
                    continue
                tokens += own
                ends.append(len(tokens))
                ids.append(doc_id)
                if len(tokens) > 4 << 20:
                    yield rows(len(tokens) // (2 * length))
        if tokens:
            tokens += encoder.end * (-(len(tokens) // 2) % length)
            yield rows(len(tokens) // (2 * length))
    return run


def _fill_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per shard with the content of its file."""
    shards: dict[int, list[tuple]] = {}
    for batch in batches:
        for shard, *row in zip(*(column.to_pylist() for column in batch.columns)):
            shards.setdefault(shard, []).append(tuple(row))
    decompressor = zstandard.ZstdDecompressor()
    for shard, rows in shards.items():
        rows.sort(key=lambda row: row[0])
        slots, tokens, ids = zip(*rows)
        index = pa.BufferOutputStream()
        table = pa.RecordBatch.from_arrays([pa.array(slots), pa.array(ids, pa.list_(pa.int64()))], names=["slot", "doc_ids"])
        with pa.ipc.new_stream(index, table.schema) as writer:
            writer.write_batch(table)
        packed = zstandard.compress(index.getvalue())
        body = b"".join([*map(decompressor.decompress, tokens), packed, struct.pack("<QQ", len(rows), len(packed))])
        yield pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), pa.array([len(rows)]), pa.array([body], pa.binary())],
                                         names=["shard", "sequences", "body"])


def write_token_shards(docs: DataFrame, path: str, vocabulary: str, key: int = 0, length: int = SEQUENCE_TOKENS,
                       shard_slots: int = SHARD_SLOTS) -> None:
    """Write the shards of ``docs`` below ``path``, as ``shard=N/sequences=M`` folders of one file.

    ``vocabulary`` is a rank file of under 65,536 tokens; the id after the last
    ends a document and fills the last sequence of a partition.  Reads
    ``doc_id`` and ``text``.  Null and empty texts have no tokens; repeated rows
    are written repeatedly.
    """
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(vocabulary))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    # One number for each input partition.
    sizes = texts.groupBy(F.spark_partition_id().alias("part")).agg(F.sum(F.octet_length("text") + F.lit(1)).alias("n")).collect()
    first, total = {}, 0
    for row in sorted(sizes):
        first[row.part] = (total, total := total - (-row.n // length))
    dealt = texts.mapInArrow(_deal(ranks, first, total, key, length, shard_slots), "shard int, slot long, tokens binary, doc_ids array<long>")
    (dealt.repartitionById(max(1, -(-total // shard_slots)), F.col("shard")).mapInArrow(_fill_shards, "shard int, sequences long, body binary")
     .select("shard", "sequences", F.col("body").cast("string")).write.partitionBy("shard", "sequences").text(path))


def _shard_files(spark: SparkSession, path: str) -> DataFrame:
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*").load(path)
    name = lambda part: F.regexp_extract("path", rf"/{part}=(\d+)/", 1)
    return files.filter("length > 0").select(name("shard").cast("int").alias("shard"), name("sequences").cast("long").alias("sequences"), "content")


def shard_steps(spark: SparkSession, path: str) -> DataFrame:
    """Each shard's number of sequences and the training step of its first one.

    Steps count the sequences in slot order, from 0 and without gaps.  Step ``s``
    is in the last shard whose ``first_step`` is not above ``s``, at byte
    ``(s - first_step) * stride``.
    """
    shards = _shard_files(spark, path).select("shard", "sequences", F.expr("shard div 4096").alias("block"))
    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    # Shards are added up in blocks, so no task sees more than a block of them.
    blocks = (shards.groupBy("block").agg(F.sum("sequences").alias("n"))
              .select("block", F.coalesce(F.sum("n").over(before().orderBy("block")), F.lit(0)).alias("earlier")))
    own = F.coalesce(F.sum("sequences").over(before("block").orderBy("shard")), F.lit(0))
    return shards.withColumn("own", own).join(blocks, "block").select("shard", "sequences", (F.col("earlier") + F.col("own")).alias("first_step"))


def read_token_shards(spark: SparkSession, path: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Slot, shard, byte offset, documents and ids (little-endian bytes) of every sequence."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                body = content.as_buffer()
                n, size = struct.unpack("<QQ", body[body.size - 17:body.size - 1])
                index = pa.ipc.open_stream(zstandard.decompress(body[body.size - 17 - size:body.size - 17])).read_next_batch()
                places = np.arange(n) * 2 * length
                yield pa.RecordBatch.from_arrays(
                    [index.column(0), pa.array(np.full(n, shard, np.int32)), pa.array(places), index.column(1),
                     pa.array([body[k:k + 2 * length].to_pybytes() for k in places.tolist()], pa.binary())],
                    names=["slot", "shard", "byte_offset", "doc_ids", "tokens"])

    return _shard_files(spark, path).select("shard", "content").mapInArrow(
        run, "slot long, shard int, byte_offset long, doc_ids array<long>, tokens binary")


def training_order(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Write all documents' tokens in training order and list every sequence with its step.

    ``vocabulary`` defaults to the multilingual rank file in ``TOKENIZER_DIR``.
    """
    path = run_folder(spark, "token-shards")
    write_token_shards(read_table(spark, data_dir, "documents"), path, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    rows = read_token_shards(spark, path).select("slot", "shard", "byte_offset", "doc_ids", F.crc32("tokens").alias("checksum"))
    step = F.expr(f"first_step + byte_offset div {2 * SEQUENCE_TOKENS}").alias("step")
    return rows.join(shard_steps(spark, path), "shard").select(*rows.columns, step)
