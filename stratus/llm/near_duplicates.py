"""Near-duplicate documents: MinHash bands find candidates, odd sketches sift them.

Documents are alike if their sets of five-word shingles have a Jaccard
similarity of 0.75 or more.  The steps are:

1. Each document gets 128 MinHash values.  Groups of four form 32 bands; a pair
   at the limit shares no band with a probability of 5 in a million.
2. The values are also folded into an odd sketch, a bitmap in which each value
   flips one bit.  The bits in which two sketches differ count the values that
   differ, most precisely where documents are much alike.
3. Documents with equal sets become one class, so copies cost one row each.
4. In every band's bucket all members are compared with the member that shares
   most buckets, which is usually the original of a group of copies.
5. Documents that were compared with the same member and are still unconnected
   are compared with each other, in blocks of a bounded size.  A block returns
   only links that connect something new, not all its pairs.
6. Pairs that pass the sketches are confirmed on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.components import connected_components
from stratus.llm.words import mix, shingle_sets, stretches, text_bytes
from stratus.session import cut_lineage, run_folder
from stratus.sources.tables import read_table

SHINGLE_WORDS = 5
PERCENT = 75
BANDS, BAND_VALUES = 32, 4
VALUES = BANDS * BAND_VALUES
SKETCH_WORDS = 8
# A sketch may put a pair this far below the limit (four standard deviations
# and more) before it is dropped unseen.
SLACK = 0.25
# Unconnected documents are compared in blocks of about this many documents and shingles.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 1024, 2_000_000

_FACTORS = mix(np.arange(1, VALUES + 1, dtype=np.uint64)) | np.uint64(1)
_SHIFTS = mix(np.arange(VALUES + 1, 2 * VALUES + 1, dtype=np.uint64))


def minhash_values(sets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """MinHash values, one row per text; texts need at least one shingle each."""
    out = np.empty((len(offsets) - 1, VALUES), np.uint64)
    # A few hundred thousand shingles at a time stay in the processor's cache.
    for first, end in stretches(offsets, 1 << 16):
        part, starts = sets[offsets[first]:offsets[end]], offsets[first:end] - offsets[first]
        for k in range(VALUES):
            out[first:end, k] = np.minimum.reduceat((part ^ _SHIFTS[k]) * _FACTORS[k], starts)
    return out


def odd_sketches(values: np.ndarray) -> np.ndarray:
    """Parity bitmaps of ``SKETCH_WORDS`` 64-bit words."""
    bits = mix(values ^ _SHIFTS) % np.uint64(64 * SKETCH_WORDS)
    out = np.zeros((len(values), SKETCH_WORDS), np.uint64)
    rows = np.arange(len(values))
    for k in range(VALUES):
        out[rows, bits[:, k] >> np.uint64(6)] ^= np.uint64(1) << (bits[:, k] & np.uint64(63))
    return out


def max_sketch_distance() -> int:
    """The number of differing bits at which a pair is ``SLACK`` below the limit."""
    flips, bits = 2 * VALUES * (1 - PERCENT / 100 + SLACK), 64 * SKETCH_WORDS
    return round(bits / 2 * (1 - (1 - 2 / bits) ** flips))


# A centre's documents are dealt over so many tasks.
SALTS = 64

FEATURES = "doc_id long, n_shingles long, set_key binary, bands array<long>, sketch array<long>"


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    lists = lambda rows: pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel().view(np.int64)), rows.shape[1]).cast(pa.list_(pa.int64()))
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        for first, end in stretches(offsets):
            sets, at = shingle_sets(data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first], SHINGLE_WORDS)
            sizes = np.diff(at)
            full = np.flatnonzero(sizes)
            keys: list[bytes | None] = [None] * len(sizes)
            bands = np.zeros((len(sizes), BANDS), np.uint64)
            sketches = np.zeros((len(sizes), SKETCH_WORDS), np.uint64)
            if len(full):
                starts = at[full]
                sums = [np.add.reduceat(x, starts) for x in (mix(sets), mix(sets ^ _SHIFTS[0]))]
                for row, *pair in zip(full.tolist(), *sums):
                    keys[row] = np.array(pair).tobytes()
                values = minhash_values(sets, np.append(starts, len(sets)))
                grouped = mix(values.reshape(-1, BANDS, BAND_VALUES) * _FACTORS[:BAND_VALUES]).sum(axis=2, dtype=np.uint64)
                bands[full] = mix(grouped + _SHIFTS[:BANDS])
                sketches[full] = odd_sketches(values)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, end - first), pa.array(sizes), pa.array(keys, pa.binary()), lists(bands), lists(sketches)],
                names=["doc_id", "n_shingles", "set_key", "bands", "sketch"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        for first, end in stretches(offsets):
            sets, at = shingle_sets(data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first], SHINGLE_WORDS)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, end - first),
                 pa.array([sets[a:b].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary())], names=["id", "shingles"])


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        alike = []
        for left, right in zip(batch.column(2), batch.column(3)):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
            small, large = sorted((a, b), key=len)
            shared = int((large[np.minimum(np.searchsorted(large, small), len(large) - 1)] == small).sum())
            alike.append(100 * shared >= PERCENT * (len(a) + len(b) - shared))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(alike, pa.bool_()))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are alike enough."""
    left = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("shingles_a")), "a")
    both = left.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("shingles_b")), "b")
    return cut_lineage(both.select("a", "b", "shingles_a", "shingles_b").mapInArrow(_confirm, "a long, b long"))


_CLOSE = (f"aggregate(zip_with(sketch_a, sketch_b, (x, y) -> bit_count(x ^ y)), 0, (s, x) -> s + x) <= {max_sketch_distance()}"
          f" and 100 * least(size_a, size_b) >= {PERCENT} * greatest(size_a, size_b)")


def _side(rows: DataFrame, side: str) -> DataFrame:
    """What sketches and sizes tell of one side of a pair."""
    return rows.select(F.col("id").alias(side), F.col("sketch").alias(f"sketch_{side}"),
                       F.col("n_shingles").alias(f"size_{side}"))


def _stars(members: DataFrame) -> DataFrame:
    """Each member ``a`` of a bucket with the bucket's most connected member ``b``."""
    ranks = members.groupBy("id").agg(F.sum("n").alias("rank"))
    centres = (members.join(ranks, "id").groupBy("bucket")
               .agg(F.min(F.struct(-F.col("rank"), "id"))["id"].alias("b")))
    return cut_lineage(members.join(centres, "bucket").select(F.col("id").alias("a"), "b").distinct())


def _block_links(group: pa.Table) -> pa.Table:
    """Links between documents of a group that connect different components."""
    ids, components, blocks = (group[name].to_numpy() for name in ("id", "component", "block"))
    components, within = components.copy(), group["low"][0] == group["high"][0]
    sketches = np.array(group["sketch"].to_pylist(), np.int64).view(np.uint64)
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in group["shingles"]]
    sizes = np.array(list(map(len, sets)))
    ends = np.cumsum(sizes)
    starts = ends - sizes
    distinct, places = np.unique(np.concatenate(sets), return_inverse=True)
    held = np.zeros(len(distinct), np.int32)
    links = []
    for i in range(len(ids) - 1):
        rest = slice(i + 1, None)
        distance = np.bitwise_count(sketches[rest] ^ sketches[i]).sum(axis=1)
        near = (distance <= max_sketch_distance()) & (100 * np.minimum(sizes[rest], sizes[i]) >= PERCENT * np.maximum(sizes[rest], sizes[i]))
        near &= (components[rest] != components[i]) & (within | (blocks[rest] != blocks[i]))
        others = np.flatnonzero(near) + i + 1
        if not len(others):
            continue
        held[places[starts[i]:ends[i]]] = 1
        if 4 * len(others) > len(ids):
            shared = np.add.reduceat(held[places], starts)[others]
        else:
            shared = np.array([held[places[starts[k]:ends[k]]].sum() for k in others])
        held[places[starts[i]:ends[i]]] = 0
        for k in others[100 * shared >= PERCENT * (sizes[others] + sizes[i] - shared)]:
            if components[k] != components[i]:
                links.append((ids[i], ids[k]))
                components[components == components[k]] = components[i]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _rest_links(stars: DataFrame, classes: DataFrame, sets: DataFrame, components: DataFrame) -> DataFrame:
    """Links between documents that share a star's centre but are not connected yet."""
    own = (stars.select("b", F.col("a").alias("id")).join(components, "id", "left")
           .join(classes.select("id", "n_shingles", "sketch"), "id")
           .select("b", "id", F.coalesce("component", "id").alias("component"), "n_shingles", "sketch",
                   F.expr(f"pmod(xxhash64(id, 1), {SALTS})").alias("salt")))
    mixed = (own.groupBy("b").agg(F.min("component").alias("first"), F.max("component").alias("last"),
                                  F.ceil(F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
             .filter("first <> last").select("b", "blocks", F.explode(F.expr(f"sequence(0L, {SALTS - 1}L)")).alias("salt")))
    # Each pair of blocks is one group, so a document goes to as many groups as there are blocks.
    rows = (own.join(mixed, ["b", "salt"]).withColumn("block", F.expr("pmod(xxhash64(id), blocks)"))
            .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    return cut_lineage(rows.select("b", "low", "high", "block", "id", "component", "sketch").join(sets, "id")
                       .groupBy("b", "low", "high").applyInArrow(_block_links, "a long, b long"))


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: its number of shingles, its group and whether it is kept.

    The group is named by its smallest ``doc_id``, and that document is kept.
    Reads ``doc_id`` and ``text`` only.  Null texts and texts without words are
    linked with nothing.  Rows that share a ``doc_id`` are judged each by its own
    text; a row without one stays alone and is kept.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    folder = run_folder(spark, "near-duplicates")
    texts.mapInArrow(_features, FEATURES).write.parquet(f"{folder}/features")
    features = spark.read.parquet(f"{folder}/features")
    with_id = features.filter("set_key is not null and doc_id is not null")
    best = F.min(F.struct("doc_id", "n_shingles", "bands", "sketch")).alias("first")
    with_id.groupBy("set_key").agg(best).select("set_key", F.col("first.doc_id").alias("id"), "first.n_shingles", "first.bands",
                                                "first.sketch").write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    banded = classes.select("id", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    members = cut_lineage(banded.join(shared, "bucket"))
    wanted = members.select(F.col("id").alias("doc_id")).distinct()
    texts.join(wanted, "doc_id", "left_semi").mapInArrow(_full_sets, "id long, shingles binary").write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    stars = _stars(members)
    pairs = stars.filter("a <> b").join(_side(classes, "a"), "a").join(_side(classes, "b"), "b").filter(_CLOSE).select("a", "b")
    links = _confirmed(pairs, sets)
    components = connected_components(links.union(_rest_links(stars, classes, sets, connected_components(links))))
    groups = classes.select("set_key", "id").join(components, "id", "left").select("set_key", F.coalesce("component", "id").alias("component"))
    return (features.select("doc_id", "n_shingles", "set_key").join(groups, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.expr("doc_id <=> component_id")))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents that are kept, with all their columns.

    Of rows that share a ``doc_id`` all stay if one is kept.
    """
    gone = group_near_duplicates(docs).groupBy("doc_id").agg(F.bool_or("kept").alias("kept")).filter("not kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))
