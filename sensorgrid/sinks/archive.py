"""An archive of raw messages that a stream appends to while its many small files are merged into few large ones.

The archive is a folder of sets, each partitioned by topic and arrival date. A
stream adds one set for each of its batches. A compaction merges the batches that
came since the last one with the partitions that they touch, into a new set. A
manifest, replaced by one rename, tells readers which partitions of merged sets
hold all batches up to which number. They add the later batches to these, so they
see each message once at every moment, and a compaction that was stopped midway
leaves nothing behind that anybody reads. Sets that no manifest names any more
stay until the archive's owner deletes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorgrid.functions.timeparse import utc_date
from sensorgrid.sinks.tables import _fs, latest_version, read_table, replace_table

COLUMNS = ("topic", "partition", "offset", "arrived_at", "msg_key", "value", "arrival_date")
SCHEMA = "partition int, offset long, arrived_at timestamp, msg_key string, value string, `set` string, topic string, arrival_date date"
FILE_BYTES = 256 << 20
PARTS = ("topic", "arrival_date")
BATCH = "set=batch-"


def _add_set(rows: DataFrame, path: str, name: str) -> None:
    """Write a set aside and make it visible by one rename; a set that exists stays as it is."""
    fs, target = _fs(rows.sparkSession, f"{path}/{name}")
    if fs.exists(target):
        return
    staging = f"{path}/_staging-{uuid.uuid4().hex}"
    rows.write.partitionBy(*PARTS).parquet(staging)
    if not fs.rename(_fs(rows.sparkSession, staging)[1], target):
        raise OSError(f"could not add {name} to {path}")


def add_batch(messages: DataFrame, path: str, batch_id: int) -> None:
    """Store one batch of messages as they are; a batch that runs again is already there."""
    rows = messages.withColumn("arrival_date", utc_date(F.col("arrived_at"))).select(*COLUMNS)
    _add_set(rows, path.rstrip("/"), f"{BATCH}{batch_id:012d}")


def _names(spark: SparkSession, path: str, start: str) -> list[str]:
    fs, folder = _fs(spark, path)
    names = [entry.getPath().getName() for entry in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(name for name in names if name.startswith(start))


def _partitions(spark: SparkSession, path: str, name: str) -> list[str]:
    """The partition folders of a set, such as topic=a/arrival_date=2018-01-01."""
    return [f"{topic}/{date}" for topic in _names(spark, f"{path}/{name}", "topic=") for date in _names(spark, f"{path}/{name}/{topic}", "arrival_date=")]


def _state(spark: SparkSession, path: str) -> tuple[dict[str, str], list[str]]:
    """The merged set of each partition, and the batches that came later."""
    merged, upto = {}, ""
    if latest_version(spark, f"{path}/_manifest"):
        for row in read_table(spark, f"{path}/_manifest").collect():
            merged[row.part] = row.name
            upto = row.upto
    return merged, [name for name in _names(spark, path, BATCH) if name > upto]


def _read(spark: SparkSession, path: str, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], SCHEMA).select(*COLUMNS)
    return spark.read.schema(SCHEMA).option("basePath", path).parquet(*[f"{path}/{folder}" for folder in folders]).select(*COLUMNS)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every archived message once, as it was received."""
    path = path.rstrip("/")
    merged, batches = _state(spark, path)
    return _read(spark, path, [f"{name}/{part}" for part, name in merged.items()] + batches)


def merge_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """The first half of a compaction: a new set, and the manifest that would make readers use it."""
    path = path.rstrip("/")
    merged, batches = _state(spark, path)
    if not batches:
        return None
    touched = {part: [f"{merged[part]}/{part}"] if part in merged else [] for name in batches for part in _partitions(spark, path, name)}
    sizes = dict.fromkeys(touched, 0)
    for part, old in touched.items():
        for folder in [*old, *(f"{name}/{part}" for name in batches)]:
            fs, place = _fs(spark, f"{path}/{folder}")
            sizes[part] += fs.getContentSummary(place).getLength() if fs.exists(place) else 0
    rows = _read(spark, path, [folder for old in touched.values() for folder in old] + batches)
    # large partitions get several files; each file has a number, and a task that writes no other
    first, pieces, files = [F.lit(""), F.lit(0)], [F.lit(""), F.lit(1)], 0
    for part, size in sizes.items():
        place = F.lit("/".join(text.split("=", 1)[1] for text in part.split("/")))
        count = max(1, -(-size // FILE_BYTES))
        first += [place, F.lit(files)]
        pieces += [place, F.lit(count)]
        files += count
    place = F.concat_ws("/", "topic", F.col("arrival_date").cast("string"))
    number = F.try_element_at(F.create_map(*first), place) + F.pmod(F.xxhash64("partition", "offset"), F.try_element_at(F.create_map(*pieces), place))
    name = f"set=merged-{uuid.uuid4().hex}"
    dealt = rows.withColumn("_file", F.coalesce(number, F.lit(0)).cast("int")).repartitionById(max(1, files), F.col("_file")).drop("_file")
    _add_set(dealt.sortWithinPartitions(*PARTS, "partition", "offset"), path, name)
    return spark.createDataFrame([(part, name if part in touched else merged[part], batches[-1]) for part in {**merged, **touched}], "part string, name string, upto string")


def compact(spark: SparkSession, path: str) -> None:
    """Merge the small files of all batches so far. One compaction at a time; the stream may go on meanwhile."""
    manifest = merge_batches(spark, path)
    if manifest is not None:
        replace_table(manifest, f"{path.rstrip('/')}/_manifest")
