"""Writer implementations (see the package docstring)."""

from __future__ import annotations

import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import cloudpickle as _cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest number of rows one output file holds; keeps files of a hot
# partition bounded without a shuffle.
MAX_RECORDS_PER_FILE = 5_000_000


def write_view(df: DataFrame, path: str, fmt: str = "parquet",
               options: dict[str, str] | None = None, partition_by: Iterable[str] = ()) -> None:
    """Replace a view (a summary collection, a rewritten table) as a whole.

    ``fmt`` may be ``parquet``, ``json`` or any installed connector (for
    example ``mongodb`` with its database and collection options).
    """
    writer = df.write.format(fmt).mode("overwrite").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    if options:
        writer = writer.options(**options)
    parts = list(partition_by)
    if parts:
        writer = writer.partitionBy(*parts)
    if fmt in ("parquet", "json", "orc", "csv", "text"):
        writer.save(path)
    else:
        writer.save()


def write_batch_partition(df: DataFrame, path: str, batch_id: int,
                          partition_by: Iterable[str] = ()) -> None:
    """Write one micro-batch's rows under ``batch_id=<id>``, replacing a replay.

    Dynamic partition overwrite replaces only the partitions present in the
    new rows, so earlier batches stay and a rerun of this batch is a no-op.
    With ``partition_by`` the rows are first rebalanced on those columns, so
    each folder gets few files, and adaptive execution splits a folder
    that holds a skewed share of the rows over several tasks.
    """
    parts = list(partition_by)
    if parts:
        df = df.hint("rebalance", *parts)
    (
        df.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(*parts, "batch_id")
        .parquet(path)
    )


def read_back(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a written folder; with ``schema`` only those columns are kept."""
    reader = spark.read
    df = reader.parquet(path)
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


@dataclass
class TopicTarget:
    """Where published messages go.

    ``format="kafka"`` with ``kafka.bootstrap.servers`` and ``topic`` options
    publishes with an idempotent producer; ``format="parquet"`` with a
    ``path`` appends the message columns as files (offline and in tests).
    ``read_options`` bound what is searched for messages sent before, for
    example ``startingTimestamp`` on Kafka.
    """

    format: str = "parquet"
    path: str | None = None
    options: dict[str, str] = field(default_factory=dict)
    read_options: dict[str, str] = field(default_factory=dict)


# Header that tells messages apart: neither key nor value does.
ID_HEADER = "message_id"
_HEADERS = "array<struct<key:string,value:binary>>"


def published_ids(spark: SparkSession, target: TopicTarget) -> DataFrame:
    """The ids (``message_id``) of the messages that a topic holds."""
    if target.format == "kafka":
        servers = {k: v for k, v in target.options.items() if k.startswith("kafka.")}
        headers = (spark.read.format("kafka").options(subscribe=target.options["topic"], includeHeaders="true")
                   .options(**servers).options(**target.read_options).load().select("headers"))
    elif path_exists(spark, target.path):
        headers = spark.read.schema(f"headers {_HEADERS}").parquet(target.path)
    else:
        headers = spark.createDataFrame([], f"headers {_HEADERS}")
    return (headers.select(F.explode("headers").alias("h")).where(F.col("h.key") == ID_HEADER)
            .select(F.col("h.value").cast("string").alias(ID_HEADER)))


def publish_messages(df: DataFrame, target: TopicTarget, id_columns: Iterable[str], only_missing: bool = True) -> None:
    """Publish ``key``/``value`` rows once (extra columns are kept in file form).

    Every message carries an id, made of ``id_columns``, in a header.  Messages
    whose id the topic holds already are left out, so a publisher that stopped
    midway can simply send everything again.  Pass ``only_missing=False``
    where none can have been sent before.
    """
    df = df.withColumn(ID_HEADER, F.concat_ws("/", *[F.col(c).cast("string") for c in id_columns]))
    if only_missing:
        df = df.join(published_ids(df.sparkSession, target), ID_HEADER, "left_anti")
    header = F.struct(F.lit(ID_HEADER).alias("key"), F.col(ID_HEADER).cast("binary").alias("value"))
    df = df.withColumn("headers", F.array(header)).drop(ID_HEADER)
    if target.format == "kafka":
        opts = {"kafka.enable.idempotence": "true", "kafka.acks": "all", **target.options}
        df.select("key", "value", "headers").write.format("kafka").options(**opts).save()
    else:
        df.write.mode("append").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(target.path)


def path_exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write line-protocol lines as text files (the offline point store)."""
    lines.select("line").write.mode("overwrite").text(path)


Poster = Callable[[str, dict, bytes, float], int]


def _post(url: str, headers: dict[str, str], body: bytes, timeout_s: float) -> int:
    """One HTTP POST; the status, or 0 when no answer came."""
    request = urllib.request.Request(url, data=body, headers=headers, method="POST")
    try:
        with urllib.request.urlopen(request, timeout=timeout_s) as response:
            return response.status
    except urllib.error.HTTPError as error:
        return error.code
    except OSError:
        return 0


@dataclass(frozen=True)
class PointStore:
    """A time-series store's write endpoint and how to talk to it.

    ``poster(address, headers, body, timeout_s)`` sends one request and returns
    the status (HTTP POST by default).  A request that fails for lack of an
    answer, with 429 or with 5xx is sent again up to ``retries`` times.
    ``keep_lines`` keeps the accepted lines in the account of what was sent.
    """

    url: str
    org: str = "primary"
    bucket: str = "primary"
    token: str | None = None
    lines_per_request: int = 5000
    retries: int = 5
    backoff_s: float = 0.2
    timeout_s: float = 30.0
    poster: Poster = _post
    keep_lines: bool = False

    @property
    def address(self) -> str:
        """The write address; points are stamped in whole seconds."""
        return f"{self.url}?{urllib.parse.urlencode({'org': self.org, 'bucket': self.bucket, 'precision': 's'})}"

    def send(self, lines: list[str]) -> int:
        """Send lines in one request until it is accepted; returns the attempts it took."""
        headers = {"Content-Type": "text/plain; charset=utf-8"}
        if self.token:
            headers["Authorization"] = f"Token {self.token}"
        body = "\n".join(lines).encode()
        for attempt in range(1, self.retries + 2):
            status = self.poster(self.address, headers, body, self.timeout_s)
            if 200 <= status < 300:
                return attempt
            if 0 < status < 500 and status != 429:
                break
            time.sleep(self.backoff_s * 2 ** (attempt - 1))
        raise RuntimeError(f"the point store did not accept {len(lines)} lines (last answer {status})")


ACCEPTED = "address string, n_lines long, attempts long, lines array<string>"


def send_lines(lines: DataFrame, store: PointStore) -> DataFrame:
    """Requests that send all lines, one row for each that the store accepted.

    The requests are sent when the result is written, from all tasks, so write it
    exactly once.  A request that is never accepted fails the job; sending
    everything again is harmless, because the store merges equal points.
    """
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for at in range(0, len(texts), store.lines_per_request):
                part = texts[at:at + store.lines_per_request]
                yield pa.RecordBatch.from_pydict({
                    "address": [store.address], "n_lines": [len(part)], "attempts": [store.send(part)],
                    "lines": pa.array([part if store.keep_lines else None], pa.list_(pa.string()))})

    return lines.select("line").mapInArrow(post, ACCEPTED)


# The functions of this module run inside Python tasks.  Pickling them by
# value lets executors run them without the package being installed there.
_cloudpickle.register_pickle_by_value(sys.modules[__name__])
