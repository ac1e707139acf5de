"""Streaming jobs survive a stop and restart, and a replayed micro-batch counts once."""

import datetime as dt
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortscope.plans import activity, membership, text
from cohortscope.sources.tables import SCHEMAS, read_table
from cohortscope.streaming import jobs
from cohortscope.streaming.incremental import CountTable
from compare import spark_rows
from sessions import tables_dir

WORD_STATE = T.StructType([T.StructField("word", T.StringType()), T.StructField("cnt", T.LongType()), T.StructField("bucket", T.IntegerType())])


def _landing(spark, table, parts):
    """Split a raw table into ``parts`` Parquet files in a new landing folder (made for the test)."""
    src = read_table(spark, tables_dir("odd"), table).withColumn("_part", F.pmod(F.xxhash64(*read_table(
        spark, tables_dir("odd"), table).columns), F.lit(parts)))
    land = tempfile.mkdtemp(prefix="landing-")
    staged = tempfile.mkdtemp(prefix="staged-")
    src.write.mode("overwrite").partitionBy("_part").parquet(staged)
    return land, staged


def _move_part(staged, land, i):
    folder = os.path.join(staged, f"_part={i}")
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            os.link(os.path.join(folder, name), os.path.join(land, f"p{i}-{name}"))


def _restart_run(spark, table, starter, parts=4):
    land, staged = _landing(spark, table, parts)
    root = tempfile.mkdtemp(prefix="stream-root-")
    ckpt = os.path.join(root, "_checkpoint")
    for i in range(parts // 2):
        _move_part(staged, land, i)
    starter(spark, land, root, ckpt)          # first run, then the query stops
    for i in range(parts // 2, parts):
        _move_part(staged, land, i)
    result, _ = starter(spark, land, root, ckpt)   # restart from the same checkpoint
    return result.read()


def test_word_count_stream_restart_equals_batch(spark):
    got = _restart_run(spark, "text_lines", jobs.start_word_count).select("word", "cnt")
    assert spark_rows(got) == spark_rows(text.word_count(spark, tables_dir("odd")))


def test_membership_ingest_restart_equals_batch_load(spark):
    got = _restart_run(spark, "membership", jobs.start_membership_ingest) \
        .select("dt", "user_id", "group_id", "group_key", "loaded_at")
    assert spark_rows(got) == spark_rows(membership.daily_membership_load(spark, tables_dir("odd")))


def test_membership_ingest_keeps_no_batch_in_memory(spark, monkeypatch):
    land, root = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-root-")
    # Made-up rows: one good day, delivered twice, and five texts that are no days.
    days = ["20260301", "20260301", "20260301\n", "20260230", "2026-03-01", "2026031", " 2026031"]
    rows = [(1, 2, "k", day, dt.datetime(2026, 3, 9 - i)) for i, day in enumerate(days)]
    spark.createDataFrame(rows, SCHEMAS["membership"]).write.mode("overwrite").parquet(land)
    kept = []
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda df, *level: kept.append(df) or df)
    table, _ = jobs.start_membership_ingest(spark, land, root, os.path.join(root, "_checkpoint"))
    assert not kept
    assert [(r.dt, r.loaded_at) for r in table.read().collect()] == [("20260301", dt.datetime(2026, 3, 8))]
    assert sorted(r.dt for r in spark.read.parquet(f"{root}/quarantine").collect()) == sorted(days[2:])


def test_campaign_status_stream_restart_equals_latest_status(spark):
    got = _restart_run(spark, "campaign_log", jobs.start_campaign_status).select(*jobs.LOG_COLUMNS)
    want = activity.campaign_latest_status(spark, tables_dir("odd")).drop("n_updates")
    assert spark_rows(got) == spark_rows(want)


def test_replayed_batch_is_not_counted_twice(spark):
    root = tempfile.mkdtemp(prefix="replay-")
    table = jobs.IncrementalTable(spark, root, WORD_STATE, WORD_STATE, "bucket",
                                  lambda d: d.groupBy("bucket", "word").agg(F.sum("cnt").alias("cnt")))
    delta = spark.createDataFrame([("a", 2, 1), ("b", 1, 3)], "word string, cnt long, bucket int")
    table.apply(delta, 0)
    table.apply(delta, 0)   # the same batch delivered again after a failure
    table.apply(delta, 1)   # a new batch with the same words
    got = {r["word"]: r["cnt"] for r in table.read().collect()}
    assert got == {"a": 4, "b": 2}


@pytest.mark.parametrize("table,starter,batch_job,cols", [
    ("membership", jobs.start_group_size, "group_size", ["dt", "group_key", "members"]),
    ("phone_log", jobs.start_phone_counts, "phone_counts", ["window_start", "action", "events"]),
    ("campaign_log", jobs.start_campaign_hourly, "campaign_hourly", ["window_start", "business_type", "campaigns"]),
])
def test_other_streams_restart_equal_batch_results(spark, table, starter, batch_job, cols):
    got = _restart_run(spark, table, starter).select(*cols)
    raw = read_table(spark, tables_dir("odd"), table)
    hour = F.date_trunc("hour", F.col("log_time" if table == "phone_log" else "execute_start_time"))
    want = {
        "group_size": lambda: raw.groupBy("dt", "group_key").agg(F.count_distinct("user_id").alias("members")),
        "phone_counts": lambda: raw.groupBy(hour.cast("timestamp_ntz").alias("window_start"), "action")
                                   .agg(F.count(F.lit(1)).alias("events")),
        "campaign_hourly": lambda: raw.where(F.col("execute_start_time").isNotNull())
                                      .groupBy(hour.cast("timestamp_ntz").alias("window_start"), "business_type")
                                      .agg(F.count_distinct("activity_id").alias("campaigns")),
    }[batch_job]()
    assert spark_rows(got) == spark_rows(want.select(*cols))


def test_files_read_per_batch_do_not_grow(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    table = jobs.IncrementalTable(spark, root, WORD_STATE, WORD_STATE, "bucket",
                                  lambda d: d.groupBy("bucket", "word").agg(F.sum("cnt").alias("cnt")))
    delta = spark.createDataFrame([("a", 1, 0), ("b", 2, 1)], WORD_STATE).coalesce(1)
    files = []
    for batch in range(20):
        table.apply(delta, batch)
        files.append(len(spark.read.parquet(table.state_path).inputFiles()))
    assert max(files[2:]) == files[2]
    assert {tuple(r) for r in table.read().select("word", "cnt").collect()} == {("a", 20), ("b", 40)}


def test_running_counts_survive_replays_and_summaries(spark):
    table = CountTable(spark, tempfile.mkdtemp(prefix="counts-"), jobs.WORD_COUNTS, "cnt", period=3)
    assert table.read().collect() == []
    for batch in range(8):
        # Made-up batches: one word in all of them, one per batch, one without a name; every second batch arrives twice.
        changed = spark.createDataFrame([("a", batch + 1), (f"w{batch}", 1), (None, 2 * batch + 1)], jobs.WORD_COUNTS)
        for _ in range(1 + batch % 2):
            table.apply(changed.limit(0) if batch == 3 else changed, batch)
        words = {f"w{b}": 1 for b in range(batch + 1) if b != 3}
        seen = 2 if batch == 3 else batch
        assert {r.word: r.cnt for r in table.read().collect()} == {"a": seen + 1, None: 2 * seen + 1} | words
    # Readers start from the last summary.
    plan = table.read()._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*period#\d+L? = 2\)", plan)


def test_hours_are_cut_without_a_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("SELECT timestamp_ntz'2026-03-08 02:30:00' AS t").select(jobs._hour("t").cast("string")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row[0] == "2026-03-08 02:00:00"


def test_a_table_keeps_its_number_of_buckets(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    assert [jobs.stored_setting(spark, root, "buckets", n) for n in (8, 64)] == [8, 8]
