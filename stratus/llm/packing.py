"""Packing documents into training sequences of a fixed size.

Best fit: each piece goes to the fullest sequence that still has room for it.
Two documents of one source, or two copies of one text, never share a
sequence, so the search goes on from the tightest fit to the next one until a
compatible sequence is found.

The rows are dealt by a hash into groups of a bounded size that are packed
side by side.  A group has thousands of pieces, so what the last sequences of
a group leave unused hardly counts, and a source with a third of all rows is
spread over all groups.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.sources.tables import read_table

# Bytes of a sequence: one token per UTF-8 byte, and one that ends a document.
CAPACITY = 8192
GROUP_PIECES = 8192

PACKED = ("bin_id long, bin_offset int, doc_id long, piece int, text_start long, length int, "
          "bin_used int")


def _bits(keys: Sequence) -> list[int]:
    """A bitmap with one bit per key; keys that are null or unique need none."""
    counts = Counter(key for key in keys if key is not None)
    place = {key: 1 << i for i, key in enumerate(key for key, n in counts.items() if n > 1)}
    return [place.get(key, 0) for key in keys]


def best_fit(lengths: Sequence[int], sources: Sequence, clusters: Sequence, capacity: int) -> list[int]:
    """The bin of each piece, for pieces in the order given (longest first packs best)."""
    open_bins: list[tuple[int, int]] = []  # (room left, bin), tightest first
    held_sources: list[int] = []
    held_clusters: list[int] = []
    out = []
    for length, source, cluster in zip(lengths, _bits(sources), _bits(clusters)):
        at = bisect_left(open_bins, (length, -1))
        while at < len(open_bins) and (held_sources[open_bins[at][1]] & source or held_clusters[open_bins[at][1]] & cluster):
            at += 1
        if at < len(open_bins):
            room, chosen = open_bins.pop(at)
        else:
            room, chosen = capacity, len(held_sources)
            held_sources.append(0)
            held_clusters.append(0)
        held_sources[chosen] |= source
        held_clusters[chosen] |= cluster
        if room > length:
            insort(open_bins, (room - length, chosen))
        out.append(chosen)
    return out


def _pack_group(capacity: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        rows = group.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable")
        none = lambda column: [None if pd.isna(x) else x for x in rows[column]]
        rows = rows.assign(bin=best_fit(rows["length"].tolist(), none("source"), none("cluster"), capacity))
        used = rows.groupby("bin")["length"]
        return pd.DataFrame({
            "bin_id": rows["group"] * (1 << 24) + rows["bin"], "bin_offset": used.cumsum() - rows["length"],
            "doc_id": rows["doc_id"], "piece": rows["piece"], "text_start": rows["text_start"],
            "length": rows["length"], "bin_used": used.transform("sum")})
    return run


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, cluster: Column | None = None) -> DataFrame:
    """Assign every document, cut into pieces of ``capacity`` where longer, to sequences.

    ``cluster`` marks copies of one text; by default equal texts are copies.
    Reads ``doc_id``, ``source`` and ``text``.  Lengths are UTF-8 bytes and the
    end mark.  A null or empty text has no tokens and no row in the result.
    Pieces without a source conflict with no source; repeated rows are packed
    apart, as copies are.
    """
    cluster = F.xxhash64("text") if cluster is None else cluster
    size = F.octet_length("text").cast("long") + 1
    rows = docs.filter("length(text) > 0").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        cluster.alias("cluster"), size.alias("size"))
    pieces = rows.select(F.ceil(F.col("size") / capacity).alias("n")).agg(F.sum("n")).first()[0] or 0
    groups = max(1, round(pieces / GROUP_PIECES))
    cut = (rows.withColumn("piece", F.explode(F.expr(f"sequence(0, cast((size - 1) div {capacity} as int))")))
           .withColumn("text_start", F.col("piece").cast("long") * capacity)
           .withColumn("length", F.least(F.lit(capacity), F.col("size") - F.col("text_start")).cast("int"))
           .withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "cluster"), F.lit(groups))).drop("size"))
    return cut.groupBy("group").applyInPandas(_pack_group(capacity), PACKED)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"))
