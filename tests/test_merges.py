"""Keyed merges: batches in any order, reruns and older rows all give the same table."""

import tempfile

from pyspark.sql import functions as F

from cohortscope.plans.activity import upsert_campaign_log
from cohortscope.plans.profiles import upsert_profiles
from cohortscope.operators.campaigns import latest_state_with_count
from cohortscope.operators.profiles import current_profile
from cohortscope.sources.tables import read_table
from compare import spark_rows
from sessions import tables_dir


def test_profile_upsert_batches_in_any_order(spark):
    raw = read_table(spark, tables_dir("odd"), "user_profile")
    want = spark_rows(current_profile(raw))
    a, b = raw.where(F.col("updated_at") < "2025-12-01"), raw.where(F.col("updated_at") >= "2025-12-01")
    for order in ((a, b), (b, a), (raw, raw)):
        target = tempfile.mkdtemp(prefix="profiles-")
        for batch in order:
            result = upsert_profiles(spark, batch, target)
        assert spark_rows(result) == want


def test_campaign_log_in_any_batches_equals_one_run(spark):
    log = read_table(spark, tables_dir("odd"), "campaign_log")
    want = spark_rows(latest_state_with_count(log))
    parts = {str(i): log.where(F.pmod(F.xxhash64("updated_at", "status"), F.lit(3)) == i) for i in range(3)}
    for order in (["0", "1", "2"], ["2", "0", "0", "1", "2"]):
        target = tempfile.mkdtemp(prefix="campaigns-")
        for batch in order:
            result = upsert_campaign_log(spark, parts[batch], target, batch)
        assert spark_rows(result) == want


def test_reloading_a_day_replaces_only_that_partition(spark):
    from cohortscope.plans.membership import load_membership, read_clean_membership
    raw = read_table(spark, tables_dir("odd"), "membership")
    target, quarantine = tempfile.mkdtemp(prefix="clean-"), tempfile.mkdtemp(prefix="bad-")
    load_membership(raw, target, quarantine)
    full = spark_rows(read_clean_membership(spark, target))
    # Reload one day from a subset of its rows: only that day changes.
    day = raw.where(F.col("dt") == "20260317").limit(5)
    load_membership(day, target, quarantine)
    after = read_clean_membership(spark, target)
    assert after.where(F.col("dt") == "20260317").count() <= 5
    assert spark_rows(after.where(F.col("dt") != "20260317")) == [r for r in full if r[0] != "20260317"]
    # A full rerun restores the clean run's table.
    load_membership(raw, target, quarantine)
    assert spark_rows(read_clean_membership(spark, target)) == full


def test_days_without_new_rows_are_emptied(spark):
    from cohortscope.plans.membership import load_membership, read_clean_membership
    raw = read_table(spark, tables_dir("odd"), "membership")
    target, quarantine = tempfile.mkdtemp(prefix="clean-"), tempfile.mkdtemp(prefix="bad-")
    load_membership(raw, target, quarantine)
    full, bad = spark_rows(read_clean_membership(spark, target)), spark.read.parquet(quarantine)
    day = raw.where("dt = '20260317'")
    others = bad.where(F.col("dt").cast("string") != "20260317").count()
    # The day comes again without bad rows, then with bad rows only.
    load_membership(day.where("group_id is not null and group_key is not null"), target, quarantine)
    assert spark_rows(read_clean_membership(spark, target)) == full
    bad = spark.read.parquet(quarantine)
    assert bad.where(F.col("dt").cast("string") == "20260317").count() == 0 and bad.count() == others
    load_membership(day.withColumn("group_id", F.lit(None).cast("long")), target, quarantine)
    assert spark_rows(read_clean_membership(spark, target)) == [r for r in full if r[0] != "20260317"]
