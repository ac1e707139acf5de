"""JSON records, campaign states and profile checks on made-up rows."""

import datetime as dt

from cohortscope.operators import campaigns as CA
from cohortscope.operators import people as P
from cohortscope.operators.profiles import profile_problems

# Made-up JSON lines, several deliberately broken.
LINES = [
    '{"id": 1, "name": "王一", "address": {"city": "A", "state": "S"}}',
    '  {"id": "2", "name": "b"}\t',
    '{"id": "x2", "name": "c"}',
    '{"id": 1.5, "name": "d"}',
    '{"name": "e"}',
    '{"id": null, "name": "f"}',
    '{"id": 7}',
    '{"id": 8, "name": null, "address": null}',
    '{"id": 9, "name": "\\u738b\\u4e8c", "tags": ["t"]}',
    '{"id": 10, "name": "trunc"',
    '',
    '   ',
    '[1, 2]',
    '{"id": 11, "name": 5}',
]


def raw(spark):
    return spark.createDataFrame([(v,) for v in LINES], "value string")


def test_flatten_reads_ids_names_and_nested_address(spark):
    rows = [tuple(r) for r in P.flatten(raw(spark)).collect()]
    assert (1, "王一", "A", "S") in rows
    assert (2, "b", None, None) in rows
    assert (None, "c", None, None) in rows and (None, "d", None, None) in rows
    assert (9, "王二", None, None) in rows
    assert len(rows) == 10      # every line that is one JSON object


def test_quarantine_reasons_follow_the_check_order(spark):
    good, bad = P.validate(raw(spark))
    reasons = {r["line"]: r["reason"] for r in bad.collect()}
    assert reasons[''] == "empty" and reasons['   '] == "empty"
    assert reasons['{"id": 10, "name": "trunc"'] == "malformed" and reasons['[1, 2]'] == "malformed"
    assert reasons['{"name": "e"}'] == "id_missing" and reasons['{"id": null, "name": "f"}'] == "id_missing"
    assert reasons['{"id": "x2", "name": "c"}'] == "id_invalid" and reasons['{"id": 1.5, "name": "d"}'] == "id_invalid"
    assert reasons['{"id": 7}'] == "name_missing"
    assert {r["id"] for r in good.collect()} == {1, 2, 9, 11}


def test_name_search_needs_a_text_name(spark):
    got = [r["text"] for r in P.names_with_prefix(raw(spark), "王", "Name: ").collect()]
    assert sorted(got) == ["Name: 王一", "Name: 王二"]


LOG = ("activity_id long, group_id long, operate_user_id long, operate_user_name string, "
       "execute_start_time timestamp_ntz, business_type int, status string, target_count int, "
       "updated_at timestamp_ntz")
MEMBERS = "user_id long, group_id long, group_key string, dt string, loaded_at timestamp_ntz"


def test_reach_is_null_without_a_snapshot_and_zero_for_an_empty_group(spark):
    t = dt.datetime(2026, 3, 17, 9)
    log = spark.createDataFrame([
        (1, 7, 9, "op", t, 1, "running", 10, t),
        (1, 7, 9, "op", t, 1, "finished", 10, t + dt.timedelta(hours=1)),
        (2, 8, 9, "op", t, 1, "finished", 10, t),                       # group 8 has no rows that day
        (3, 7, 9, "op", t + dt.timedelta(days=5), 1, "finished", 10, t),  # no snapshot that day
        (4, 7, 9, "op", t, 1, "finished", 10, t),
        (4, 7, 9, "op", t, 1, "cancelled", 10, t + dt.timedelta(hours=2)),  # latest state not finished
    ], LOG)
    members = spark.createDataFrame([(u, 7, "k", "20260317", None) for u in (1, 1, 2)], MEMBERS)
    got = {r["activity_id"]: r["reach"] for r in CA.reach(log, members).collect()}
    assert got == {1: 2, 2: 0, 3: None}


def test_profile_problem_reasons_are_sorted_and_complete(spark):
    p = spark.createDataFrame([
        (1, None, None, None, None, None),
        (2, "13800138000", "M", 30, "bachelor", None),
        (3, "12345", "x", 0, "primary", None),
    ], "user_id long, phone string, sex string, age int, education string, updated_at timestamp_ntz")
    got = {r["user_id"]: r["reasons"] for r in profile_problems(p).collect()}
    assert got[1] == ["age_null", "education_null", "phone_null", "sex_null"]
    assert got[2] == []
    assert got[3] == ["age_range", "phone_invalid", "sex_unknown"]
