"""Approximate jobs stay within their error bounds of the exact answer."""

import pytest
from pyspark.sql import functions as F

from cohortscope.plans import activity, membership, people, text
from compare import duck
from sessions import tables_dir

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_group_daily_size_approx_within_bound(spark, scale):
    d = tables_dir(scale)
    est = membership.group_daily_size_approx(spark, d)
    exact = membership.group_daily_size(spark, d)
    j = exact.join(est, ["dt", "group_id"], "full")
    assert j.where(F.col("members").isNull() | F.col("members_est").isNull()).count() == 0
    bad = j.where(F.abs(F.col("members_est") - F.col("members"))
                  > F.greatest(F.lit(2.0), F.col("members") * 0.05))
    assert bad.count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_phone_distinct_approx_within_bound(spark, scale):
    d = tables_dir(scale)
    est = activity.phone_distinct_approx(spark, d)
    exact = activity.phone_activity_daily(spark, d)
    con = duck(d)
    rows = con.sql("""
        WITH l AS (SELECT CAST(log_time AS DATE) AS day,
                          regexp_replace(phone, '[^0-9]', '', 'g') AS dg FROM phone_log),
        n AS (SELECT day, CASE WHEN length(dg) = 13 AND starts_with(dg, '86') THEN substr(dg, 3) ELSE dg END AS p
              FROM l)
        SELECT day, count(DISTINCT CASE WHEN length(p) = 11 THEN p END) FROM n GROUP BY day""").fetchall()
    truth = dict(rows)
    got = {r["day"]: r["phones_est"] for r in est.collect()}
    assert set(got) == set(truth)
    for day, n in truth.items():
        assert abs(got[day] - n) <= max(2, 0.05 * n), (day, got[day], n)
    assert exact.count() > 0


@pytest.mark.parametrize("scale", SCALES)
def test_top_words_approx_bounds(spark, scale):
    d = tables_dir(scale)
    exact = {r["word"]: r["cnt"] for r in text.word_frequency_normalized(spark, d).collect()}
    n = sum(exact.values())
    got = {r["word"]: r["cnt_est"] for r in text.top_words_approx(spark, d).collect()}
    for w, c in exact.items():
        if c >= 0.001 * n:
            assert w in got, w
    for w, c in got.items():
        assert exact[w] >= 0.0005 * n
        assert abs(c - exact[w]) <= 0.0005 * n


def test_top_words_approx_on_many_partitions(spark):
    # Made-up lines: one very common word, a few medium ones and a long tail.
    rows = [("f", i, "the " * 5 + f"w{i % 7} tail{i}") for i in range(3000)]
    lines = spark.createDataFrame(rows, "path string, line_no int, value string").repartition(6)
    from cohortscope.operators.text import frequent_words_approx, word_frequency
    exact = {r["word"]: r["cnt"] for r in word_frequency(lines).collect()}
    n = sum(exact.values())
    got = {r["word"]: r["cnt_est"] for r in frequent_words_approx(lines, capacity=4000).collect()}
    assert "the" in got and all(f"w{i}" in got for i in range(7))
    for w, c in got.items():
        assert abs(c - exact[w]) <= 0.0005 * n


@pytest.mark.parametrize("scale", SCALES)
def test_people_schema_lists_known_fields(spark, scale):
    rows = {r["field"]: r for r in people.people_json_schema(spark, tables_dir(scale)).collect()}
    assert {"id", "name", "address", "address.city"} <= set(rows)
    assert rows["address.city"]["records"] <= rows["address"]["records"]
