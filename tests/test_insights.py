"""Funnels, reach, search, suggestions and live matches, against plain versions on made-up rows."""

import datetime as dt
import itertools
import math
import os
import re
from collections import Counter

import numpy as np
import pytest

from cohortscope.operators import coverage, funnels, search, stays, uplift
from cohortscope.sources.tables import SCHEMAS
from cohortscope.streaming import push_matches
from compare import spark_rows
from sessions import tables_dir

START = dt.datetime(2026, 3, 1)
HOUR = dt.timedelta(hours=1)


def phone(i):
    return f"139{i:08d}"


def funnel_counts(rows, actions, days):
    far = Counter()
    for number in {p for p, _, _ in rows}:
        own = sorted((t, a) for p, t, a in rows if p == number)
        reached = [{t for t, a in own if a == actions[0]}]
        for action in actions[1:]:
            reached.append({t for t, a in own if a == action and any(dt.timedelta(0) < t - s <= dt.timedelta(days=days) for s in reached[-1])})
        far.update(i for i, times in enumerate(reached) if times)
    return [far[i] for i in range(len(actions))]


@pytest.mark.parametrize("actions", [["a"], ["a", "b", "c"], ["a", "a", "b", "a"], ["a", "never", "b"]])
def test_funnel_matches_a_plain_version(spark, actions):
    rng = np.random.default_rng(1)
    # Made-up log: one phone has a third of all rows, and many rows share a moment.
    rows = [(phone(0 if i % 3 == 0 else rng.integers(1, 150)), START + HOUR * int(rng.integers(0, 900)), "abcd"[rng.integers(4)]) for i in range(1500)]
    log = spark.createDataFrame([(*r, None) for r in rows + rows[:50]] + [("123", START, "a", None)], SCHEMAS["phone_log"])
    found = funnels.funnel(log, actions, 2).orderBy("step").collect()
    counts = funnel_counts(rows, actions, 2)
    assert [(r.step, r.action, r.phones) for r in found] == list(zip(itertools.count(1), actions, counts))
    assert [r.rate for r in found] == [None, *(b / a if a else None for a, b in itertools.pairwise(counts))]
    assert [r.phones for r in funnels.funnel(log.limit(0), actions).collect()] == [0] * len(actions)


def membership(spark, rows):
    """Membership rows from (user_id, group_id, dt)."""
    return spark.createDataFrame([(u, g, "k", day, START) for u, g, day in rows], SCHEMAS["membership"])


def test_reach_matches_a_plain_version(spark):
    rng = np.random.default_rng(2)
    # Made-up members: groups of very different size, two of them equal, one without new users, one user in all groups.
    groups = {g: set(rng.integers(0, 400, 300 // g).tolist()) | {1000} for g in range(1, 25)}
    groups |= {30: groups[1], 31: {1000}}
    rows = [(u, g, "20260301") for g, users in groups.items() for u in users]
    expected, reached = [], set()
    for step in range(1, 40):
        added, group = max((len(users - reached), -g) for g, users in groups.items())
        if not added:
            break
        reached |= groups[-group]
        expected.append((step, -group, len(groups[-group]), added, len(reached)))
    table = membership(spark, rows + rows[:9] + [(5000, 99, "20260302"), (5001, None, "20260301")])
    assert [tuple(r) for r in coverage.max_reach(table, "20260301", 40).orderBy("step").collect()] == expected
    assert [tuple(r) for r in coverage.max_reach(table, "20260301", 3).orderBy("step").collect()] == expected[:3]
    assert coverage.max_reach(table, "20270101").count() == 0


def test_search_matches_a_plain_version(spark):
    texts = ["red fox", "Red, red FOX!", "", None, "a blue fox and a red hen", "hen", "blue " * 30, "hen", "café fox", "fox-red"] * 3 + ["green"]
    lines = spark.createDataFrame([("p", i, t) for i, t in enumerate(texts)], SCHEMAS["text_lines"])
    words = [re.findall(r"\w+", (t or "").lower().replace("café", "café")) for t in texts]
    mean = sum(map(len, words)) / len(texts)
    expected = []
    for text in ("red hen red", "CAFÉ", "missing", "!!"):
        scored = []
        for i, line in enumerate(words):
            score = 0
            for w in set(re.findall(r"\w+", text.lower())) & set(line):
                n, f = sum(w in other for other in words), line.count(w)
                score += math.log(1 + (len(texts) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(line) / mean))
            if score:
                scored.append((i, round(score, 6)))
        expected += [(text, i, s, r) for i, s in scored if (r := 1 + sum(t > s for _, t in scored)) <= 4]
    found = search.search_lines(lines, ["red hen red", "CAFÉ", "missing", "!!", "CAFÉ"], 4)
    assert sorted((r.search, r.line_no, r.score, r["rank"]) for r in found.collect()) == sorted(expected)
    assert search.search_lines(lines, ["..."]).count() == search.search_lines(lines.limit(0), ["red"]).count() == 0


def test_uplift_by_hand(spark):
    # Made-up users 0-9; 0-3 are targeted.  Users 0, 1 and 4-7 are alike, 2 has nobody like them, 3 has no valid phone.
    people = [(u, phone(u) if u != 3 else "12", "M" if u != 2 else None, 35 if u < 8 else 41, "x", START) for u in range(10)]
    profile = spark.createDataFrame(people, SCHEMAS["user_profile"])
    members = membership(spark, [(u, 1 if u < 4 else 2 if u < 8 else None, "20260305") for u in range(10)])
    start = dt.datetime(2026, 3, 5, 12)
    log = spark.createDataFrame([(8, 1, 1, "n", start, 1, "finished", 5, start)], SCHEMAS["campaign_log"])
    opened = [(0, start), (0, start + HOUR), (1, start - HOUR), (2, start + HOUR), (4, start + 71 * HOUR), (5, start + 72 * HOUR), (6, start - HOUR), (6, start + 70 * HOUR), (8, start)]
    actions = spark.createDataFrame([(phone(u), t, "push_open", None) for u, t in opened], SCHEMAS["phone_log"])
    assert spark_rows(uplift.uplift(log, members, profile, actions)) == [(8, 2, 1, 1.0)]
    assert uplift.uplift(log.limit(0), members, profile, actions).count() == 0


def test_survival_and_profiles_by_hand(spark):
    day = lambda n: f"202603{n:02d}"
    # Snapshots on days 1 to 6.  User 1 was there before the first; 2 stays two days, 3 until the end, 4 one day.
    rows = [(1, 9, day(d)) for d in (1, 2, 3)] + [(2, 9, day(d)) for d in (2, 3)] + [(3, 9, day(d)) for d in (3, 4, 5, 6)] + [(4, 9, day(5)), (0, 8, day(6))]
    assert spark_rows(stays.survival(membership(spark, rows))) == [(9, 1, 3, 1, round(2 / 3, 9)), (9, 2, 2, 1, round(1 / 3, 9))]
    versions = [(3, None, "F", age, "x", START + dt.timedelta(days=n, hours=23)) for n, age in ((3, 30), (3, 31), (4, 32))]
    found = stays.profile_as_of(membership(spark, rows), spark.createDataFrame(versions, SCHEMAS["user_profile"]))
    assert {(r.dt, r.age) for r in found.collect() if r.user_id == 3} == {(day(3), None), (day(4), 31), (day(5), 32), (day(6), 32)}
    assert found.count() == len(rows)


@pytest.fixture(scope="module")
def live(spark):
    """Made-up campaign and phone logs that fit each other, and who is reached."""
    rng = np.random.default_rng(5)
    runs = [(i % 40, int(rng.integers(1, 6)), 1, "n", START + HOUR * int(rng.integers(0, 300)), 1, "finished" if i % 4 else "running", 5, START) for i in range(60)]
    opens = [(phone(rng.integers(50)), START + HOUR * int(rng.integers(0, 400)), "push_open" if i % 3 else "login", None) for i in range(400)]
    reached = {(f"202603{d:02d}", int(rng.integers(1, 6)), phone(u)) for u in range(50) for d in range(1, 15)}
    expected = {(a, g, s, p, t) for a, g, _, _, s, _, status, _, _ in runs if status == "finished" for p, t, action, _ in opens
                if action == "push_open" and s <= t < s + 72 * HOUR and (s.strftime("%Y%m%d"), g, p) in reached}
    table = spark.createDataFrame(sorted(reached), "dt string, group_id long, norm_phone string")
    return runs + runs[:5], opens + opens[:9], table, expected


@pytest.mark.parametrize("order", ["campaigns first", "phones first", "mixed"])
def test_live_matches_in_any_order_with_a_restart(spark, live, tmp_path, order):
    runs, opens, reached, expected = live
    files = [("campaign_log", runs[i::3]) for i in range(3)] + [("phone_log", opens[i::3]) for i in range(3)]
    files = {"campaigns first": files, "phones first": files[::-1], "mixed": files[::2] + files[1::2]}[order]
    for name in ("campaign_log", "phone_log"):
        os.makedirs(tmp_path / name)
    for stop in (3, 6):
        for i in range(stop - 3, stop):
            name, rows = files[i]
            spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).toPandas().to_parquet(tmp_path / name / f"{i}.parquet", coerce_timestamps="us")
        push_matches.start_push_matches(spark, str(tmp_path / "campaign_log"), str(tmp_path / "phone_log"), reached,
                                        str(tmp_path / "matches"), str(tmp_path / "checkpoint"), max_files=1)
    found = [tuple(r) for r in push_matches.read_matches(spark, str(tmp_path / "matches")).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and len(expected) > 50


def test_live_matches_with_bounded_state(spark, live, tmp_path):
    runs, opens, reached, expected = live
    for name, rows in (("campaign_log", runs), ("phone_log", opens)):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(str(tmp_path / name))
    push_matches.start_push_matches(spark, str(tmp_path / "campaign_log"), str(tmp_path / "phone_log"), reached,
                                    str(tmp_path / "matches"), str(tmp_path / "checkpoint"), lateness="20 days")
    assert {tuple(r) for r in push_matches.read_matches(spark, str(tmp_path / "matches")).collect()} == expected


def test_live_match_job_without_matches(spark):
    assert push_matches.push_open_live_match(spark, tables_dir("sf0.001")).columns == ["activity_id", "group_id", "execute_start_time", "phone", "log_time"]
