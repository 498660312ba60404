"""The raw archive stays whole while it grows and is compacted."""

from collections import Counter

from sensorgrid.sinks import archive
from tests.conftest import MESSAGE_SCHEMA


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def test_readers_see_each_message_once_at_every_moment(spark, odd, scratch, monkeypatch):
    path = f"{scratch}/archive"
    messages = spark.read.parquet(f"{odd}/sensor_messages.parquet").select(*(c.split()[0] for c in MESSAGE_SCHEMA.split(", "))).checkpoint()
    assert archive.read_archive(spark, path).count() == 0
    seen = Counter()
    for batch in range(6):
        part = messages.where(f"pmod(offset, 6) = {batch}")
        for _ in range(1 + batch % 2):  # every other batch comes twice
            archive.add_batch(part, path, 2 * batch)
        seen += rows_of(part)
        planned = archive.read_archive(spark, path)
        if batch == 1:
            archive.merge_batches(spark, path)  # a compaction that stops before its manifest is in place
        elif batch in (2, 4):
            archive.compact(spark, path)
        for found in (planned, archive.read_archive(spark, path)):
            assert rows_of(found.drop("arrival_date")) == seen
    monkeypatch.setattr(archive, "FILE_BYTES", 20_000)
    archive.compact(spark, path)
    found = archive.read_archive(spark, path)
    files = found.inputFiles()
    archive.compact(spark, path)
    assert archive.read_archive(spark, path).inputFiles() == files
    assert rows_of(found.drop("arrival_date")) == seen == rows_of(messages)
    assert found.where("arrival_date <> to_date(arrived_at)").isEmpty()
    assert 2 < len(files) < 80


def test_few_files_for_each_topic_and_date(spark, sf001, scratch):
    path = f"{scratch}/archive-few"
    messages = spark.read.parquet(f"{sf001}/sensor_messages.parquet")
    for batch in range(3):
        archive.add_batch(messages.where(f"pmod(offset, 3) = {batch}").repartition(4), path, batch)
    archive.compact(spark, path)
    found = archive.read_archive(spark, path)
    assert len(found.inputFiles()) == found.select("topic", "arrival_date").distinct().count()


def test_a_task_writes_one_file(spark, sf001, scratch, monkeypatch):
    monkeypatch.setattr(archive, "FILE_BYTES", 50_000)
    path = f"{scratch}/archive-tasks"
    messages = spark.read.parquet(f"{sf001}/sensor_messages.parquet")
    archive.add_batch(messages, path, 0)
    archive.compact(spark, path)
    found = archive.read_archive(spark, path)
    tasks = [name.rsplit("/", 1)[1].split("-")[1] for name in found.inputFiles()]
    assert len(tasks) == len(set(tasks)) > 4 and found.count() == messages.count()
