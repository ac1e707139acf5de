"""Rules that are easy to get wrong, pinned on small made-up rows."""

import datetime as dt

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from cohortscope.functions.columns import band_flag, label, normalize_phone, space_tokens, text_map
from cohortscope.operators import cohorts as C
from cohortscope.operators import staff as S
from cohortscope.operators import text as X
from cohortscope.operators.profiles import current_profile
from cohortscope.sinks.tables import append_table, create_table_like, export

MEMBERS = "user_id long, group_id long, group_key string, dt string, loaded_at timestamp_ntz"
PROFILE = "user_id long, phone string, sex string, age int, education string, updated_at timestamp_ntz"
DAY = "20260317"


def members(spark, rows):
    return spark.createDataFrame([(u, g, k, d, None) for u, g, k, d in rows], MEMBERS)


def profiles(spark, rows):
    return spark.createDataFrame([(u, None, s, a, e, None) for u, s, a, e in rows], PROFILE)


def as_dict(df, *key):
    return {tuple(r[k] for k in key): r["cnt"] for r in df.collect()}


def test_counts_are_of_member_rows_not_distinct_users(spark):
    # One group holds users 1, 1, 2, 3; user 1 is F, user 2 has NULL sex, user 3 has no profile.
    m = members(spark, [(1, 7, "k", DAY), (1, 7, "k", DAY), (2, 7, "k", DAY), (3, 7, "k", DAY)])
    p = profiles(spark, [(1, "F", 30, "x"), (2, None, 40, "y")])
    got = as_dict(C.attribute_profile(C.select_cohort(m, DAY, ["k"]), p), "group_key", "attribute", "value")
    assert got[("k", "sex", "F")] == 2 and got[("k", "sex", None)] == 1
    assert sum(v for (k, a, _), v in got.items() if a == "age") == 3


def test_group_key_selects_and_group_id_groups(spark):
    # One key covers group ids 7 and 8.
    m = members(spark, [(1, 7, "k", DAY), (2, 8, "k", DAY)])
    p = profiles(spark, [(1, "F", 30, "x"), (2, "M", 40, "y")])
    sel = C.select_cohort(m, DAY, ["k"])
    by_id = C.attribute_profile(sel, p, by="group_id", attributes=("sex", "education"))
    by_key = C.attribute_profile(sel, p, by="group_key")
    assert {r["group_id"] for r in by_id.collect()} == {7, 8}
    assert {r["group_key"] for r in by_key.collect()} == {"k"}


def test_keys_compare_as_text(spark):
    m = members(spark, [(1, 1, "3111", DAY), (2, 2, "03111", DAY), (3, 3, "vip", DAY), (4, 4, " 3111", DAY)])
    assert [r["user_id"] for r in C.select_cohort(m, DAY, ["3111"]).collect()] == [1]


def test_report_groups_by_name_and_id_and_drops_failed_lookups(spark):
    log = spark.createDataFrame([
        (1, "k", "g", 1, 10, "ann", dt.datetime(2026, 2, 1)),
        (2, "k", "g", 1, 10, "ann(旧)", dt.datetime(2026, 2, 1)),
        (3, "k", "g", 2, 11, "bob", dt.datetime(2026, 2, 1)),      # inactive
        (4, "k", "g", 1, 12, "cy", dt.datetime(2026, 2, 1)),       # no job title
        (5, "k", "g", 1, 10, "ann", dt.datetime(2025, 12, 31, 23, 59, 59)),   # a second before the cutoff
        (6, "k", "g", 1, 10, "ann", dt.datetime(2026, 1, 1)),      # exactly at the cutoff
    ], "group_id long, group_key string, group_name string, group_type int, operate_user_id long, "
       "operate_user_name string, created timestamp_ntz")
    staff = spark.createDataFrame([(10, "ann", 1, 100, 1), (11, "bob", 0, 100, 1), (12, "cy", 1, 100, 99)],
                                  "id long, user_name string, user_status int, dep_id long, jobs_id long")
    dep = spark.createDataFrame([(100, "ops")], "id long, dep_name string")
    job = spark.createDataFrame([(1, "lead")], "id long, sta_name string")
    got = {(r["operate_user_name"], r["operate_user_id"]): r["cnt"]
           for r in S.group_creator_counts(log, staff, dep, job).collect()}
    assert got == {("ann", 10): 2, ("ann(旧)", 10): 1}


def test_limit_comes_before_the_status_filter(spark):
    staff = spark.createDataFrame([(i, f"u{i}", s, 0) for i, s in [(1, 0), (2, 1), (3, 1), (4, 1)]],
                                  "id long, user_name string, user_status int, user_type int")
    assert [r["id"] for r in S.active_summary(staff, 2).collect()] == [2]


def test_space_split_follows_line_split_rules(spark):
    lines = spark.createDataFrame([("a  b",), (" a",), ("a  ",), ("",), ("   ",), ("a\tb",)], "value string")
    got = [r["t"] for r in lines.select(space_tokens("value").alias("t")).collect()]
    assert got == [["a", "", "b"], ["", "a"], ["a"], [""], [], ["a\tb"]]


def test_half_open_band_and_null(spark):
    ages = spark.createDataFrame([(9,), (10,), (19,), (20,), (None,)], "age int")
    assert [r[0] for r in ages.select(band_flag("age", 10, 20)).collect()] == [0, 1, 1, 0, 0]


def test_labels_and_maps(spark):
    df = spark.createDataFrame([(None, 1), ("bob", 1)], "user_name string, user_type int")
    rows = df.select(label("user_name", "Name: ").alias("l"), text_map("user_name", "user_type").alias("m")).collect()
    assert rows[0]["l"] == "Name: null" and rows[1]["m"] == {"user_name": "bob", "user_type": "1"}


def test_group_sets_skip_null_and_are_sorted(spark):
    m = members(spark, [(1, 2, "k", DAY), (1, 2, "k", DAY), (1, None, "k", DAY), (2, None, "k", DAY)])
    got = {r["user_id"]: (r["group_ids"], r["n_groups"]) for r in C.group_sets(m).collect()}
    assert got == {1: ([2], 1), 2: ([], 0)}


def test_sum_is_64_bit_and_null_when_empty(spark):
    df = spark.createDataFrame([(2147483647,)], "target_count int")
    row = X.scale_filter_sum(df, "target_count").first()
    assert row["total"] == 6442450941 and row["kept"] == 1
    empty = X.scale_filter_sum(df.where("false"), "target_count").first()
    assert empty["total"] is None and empty["kept"] == 0 and empty["kept_sum"] is None


def test_phone_normalisation(spark):
    df = spark.createDataFrame([("138 0013 8000",), ("+86 138 0013 8000",), ("100-1234-5678",), ("12345",),
                                (None,), ("8613800138000",)], "phone string")
    got = [r[0] for r in df.select(normalize_phone("phone")).collect()]
    assert got == ["13800138000", "13800138000", "10012345678", None, None, "13800138000"]


def test_current_profile_tie_rules(spark):
    t = dt.datetime(2026, 1, 1)
    p = spark.createDataFrame([(1, "1", "F", 30, "a", t), (1, "1", None, 99, "z", t), (1, "1", "M", 20, "a", t),
                               (2, "2", "F", 1, "a", t), (2, "2", "F", 1, "a", t + dt.timedelta(seconds=1))],
                              PROFILE)
    got = {r["user_id"]: (r["sex"], r["updated_at"]) for r in current_profile(p).collect()}
    assert got == {1: ("M", t), 2: ("F", t + dt.timedelta(seconds=1))}


def test_appends_double_and_exports_refuse_existing_paths(spark, scratch_dir):
    df = spark.createDataFrame([(1, "a")], "id long, name string")
    spark.sql("CREATE DATABASE IF NOT EXISTS t_append")
    create_table_like(spark, "t_append.t", df.schema, f"{scratch_dir}/append_t")
    append_table(df, "t_append.t")
    append_table(df, "t_append.t")
    assert spark.table("t_append.t").count() == 2
    export(df, "json", f"{scratch_dir}/export_once")
    with pytest.raises(Exception):
        export(df, "json", f"{scratch_dir}/export_once")


def test_rollup_levels_sum_up(spark):
    log = spark.createDataFrame([(10, 1, dt.datetime(2026, 2, 1)), (10, 2, dt.datetime(2026, 2, 2)),
                                 (11, 1, dt.datetime(2026, 2, 3)), (12, 1, dt.datetime(2026, 2, 3))],
                                "operate_user_id long, group_type int, created timestamp_ntz")
    staff = spark.createDataFrame([(10, 1, 100, 1), (11, 1, 100, None), (12, 1, None, 2)],
                                  "id long, user_status int, dep_id long, jobs_id long")
    rows = {(r["level"], r["dep_id"], r["jobs_id"]): (r["groups"], r["operators"])
            for r in S.department_rollup(log, staff).collect()}
    assert rows[("all", None, None)] == (4, 3)
    assert rows[("dep", 100, None)] == (3, 2) and rows[("dep", None, None)] == (1, 1)
    assert rows[("dep_job", 100, None)] == (1, 1)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 6), st.sampled_from(["a", "b", "c", "zz"])), min_size=1, max_size=25),
       st.lists(st.tuples(st.integers(1, 6), st.sampled_from(["F", "M", None]), st.sampled_from([10, 20, None])),
                max_size=12))
def test_one_pass_profile_equals_per_key_loop_and_totals_agree(spark, member_rows, profile_rows):
    m = members(spark, [(u, 1, k, DAY) for u, k in member_rows]).repartition(3)
    p = profiles(spark, [(u, s, a, "e") for u, s, a in profile_rows])
    one_pass = as_dict(C.attribute_profile(C.select_cohort(m, DAY, ["a", "b", "c"]), p),
                       "group_key", "attribute", "value")
    loop = {}
    for key in ["a", "b", "c"]:
        j = C.select_cohort(m, DAY, [key]).join(p, "user_id")
        for a in ("sex", "age", "education"):
            for r in j.groupBy(F.col(a).cast("string").alias("v")).count().collect():
                loop[(key, a, r["v"])] = r["count"]
    assert one_pass == loop
    for key in ["a", "b", "c"]:
        totals = {a: sum(v for (k, at, _), v in one_pass.items() if k == key and at == a)
                  for a in ("sex", "age", "education")}
        assert len(set(totals.values())) == 1


def test_normalised_words_merge_unicode_forms_and_case(spark):
    decomposed = "cafe\u0301"   # e followed by a combining acute accent
    lines = spark.createDataFrame([("f", 1, f"Caf\u00e9 and {decomposed}!"), ("f", 2, "THE the 本科, x1"),
                                   ("f", 3, "")],
                                  "path string, line_no int, value string")
    got = {r["word"]: (r["cnt"], r["lines"]) for r in X.word_frequency(lines).collect()}
    assert got == {"caf\u00e9": (2, 1), "and": (1, 1), "the": (2, 1), "本科": (1, 1), "x1": (1, 1)}
