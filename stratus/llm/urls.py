"""Allow and block rules for web addresses, applied by a sorted sweep.

A rule names a host and the start of a path.  It fits the host and all its
subdomains.  Written with the host's labels reversed (``org/example#/en/``) a
rule is the start of every address it fits, so it covers one interval of the
sorted addresses, and rules nest or are apart.  Rules and addresses are sorted
together; a sweep keeps the rules that are open at the moment on a stack.

An address has one key for each suffix of its host, which makes a rule on
``com`` with a path reach all hosts below it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.session import cut_lineage
from stratus.sources.tables import read_table

RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/"))
DEFAULT_VERDICT = "allow"


def split_rule(rule: str) -> tuple[str, str]:
    """The host and the path of a rule such as ``example.org/en/``."""
    host, slash, path = rule.partition("/")
    return host.lower(), slash + path


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """Rules given as (verdict, text) as a table of verdict, rule, host and path."""
    return spark.createDataFrame([(verdict, rule, *split_rule(rule)) for verdict, rule in rules],
                                 "verdict string, rule string, host string, path string")


def address_parts(url: str) -> tuple[F.Column, F.Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring({url}, instr({url}, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _key(host: F.Column, path: F.Column) -> F.Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "/"), F.lit("#"), path)


def _sweep(opened: dict[int, list[tuple[str, str, str]]]):
    """A function for sorted rows that gives each address the deepest open rule.

    ``opened`` has, for each partition, the rules that start before it and
    reach into it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack = list(opened.get(TaskContext.get().partitionId(), []))
        for batch in batches:
            found: list[tuple] = []
            for key, is_address, rule, verdict, host, path in zip(*(c.to_pylist() for c in batch.columns)):
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if not is_address:
                    stack.append((key, rule, verdict))
                elif stack:
                    found.append((host, path, *stack[-1][1:]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.string()) for x in zip(*found)],
                                                 names=["host", "path", "rule", "verdict"])
    return run


def match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest fitting rule of each distinct ``host`` and ``path`` that has one.

    Of two rules of equal length the one with the longer host wins.
    """
    # Addresses are made distinct first, so a page that is listed a million
    # times costs one row in the sweep.
    labels = F.split("host", r"\.")
    keys = (addresses.select("host", "path").distinct()
            .withColumn("from", F.explode(F.sequence(F.lit(1), F.size(labels))))
            .select(_key(F.array_join(F.slice(labels, F.col("from"), F.size(labels)), "."), F.col("path")).alias("key"),
                    F.lit(1).alias("is_address"), F.lit(None).cast("string").alias("rule"),
                    F.lit(None).cast("string").alias("verdict"), "host", "path"))
    starts = rules.select(_key(F.col("host"), F.col("path")).alias("key"), F.lit(0).alias("is_address"),
                          "rule", "verdict", "host", "path").dropDuplicates(["key"])
    order = ["key", "is_address", "host", "path"]
    # The written copy fixes which rows are in which partition.
    events = cut_lineage(keys.unionByName(starts).repartitionByRange(*order).sortWithinPartitions(*order))
    # A partition's first key tells which earlier rules are still open there:
    # those that are its starts.  That is one short list for each partition.
    longest_key = starts.agg(F.max(F.length("key"))).first()[0] or 1
    first = (events.groupBy(F.spark_partition_id().alias("part")).agg(F.min(F.struct("key", "is_address")).alias("first"))
             .select("part", F.col("first.key").alias("first"),
                     F.explode(F.expr(f"transform(sequence(1, least({longest_key}, length(first.key))), n -> substring(first.key, 1, n))")).alias("key")))
    opened: dict[int, list[tuple[str, str, str]]] = {}
    for row in first.join(starts, "key").orderBy("part", F.length("key")).select("part", "key", "rule", "verdict").collect():
        opened.setdefault(row.part, []).append((row.key, row.rule, row.verdict))
    fits = events.mapInArrow(_sweep(opened), "host string, path string, rule string, verdict string")
    longest = F.max(F.struct(F.length("rule").alias("size"), F.instr("rule", "/").alias("host_size"), "rule", "verdict"))
    return fits.groupBy("host", "path").agg(longest.alias("best")).select("host", "path", "best.rule", "best.verdict")


def judge_addresses(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """Host, path, deciding rule and verdict of every row of ``pages``.

    Reads ``page_id`` and ``url`` only.  A null address, or one without
    ``://``, has an empty host and path and gets the default verdict, as does
    an address that no rule fits.  Repeated rows are all returned.
    """
    host, path = address_parts("url")
    rows = pages.select("page_id", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))
    return (rows.join(match_rules(rows, rules), ["host", "path"], "left")
            .select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")))


def page_address_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the standard rules on every page's address."""
    return judge_addresses(read_table(spark, data_dir, "pages"), rule_table(spark, RULES))
