"""Shared sequences, moves between groups, fair splits and erasure, against plain versions on made-up rows."""

import datetime as dt
import itertools
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortscope.operators import audiences
from cohortscope.sources.tables import SCHEMAS, read_table
from compare import spark_rows
from sessions import tables_dir

START = dt.datetime(2026, 3, 1)


def plain_sequences(rows, min_phones):
    """Grows every shared sequence by one action at a time; a phone shows it if the earliest matches exist."""
    logs = defaultdict(set)
    for phone, time, action in rows:
        logs[phone].add((time, action))
    logs = {p: sorted(log) for p, log in logs.items()}
    actions = {a for _, _, a in rows}
    found, front = {}, {(): dict.fromkeys(logs, dt.datetime.min)}
    while front:
        longer = {}
        for sequence, ends in front.items():
            for action in actions:
                then = {p: min((t for t, a in logs[p] if a == action and t > end), default=None) for p, end in ends.items()}
                then = {p: t for p, t in then.items() if t}
                if len(then) >= min_phones:
                    longer[*sequence, action] = then
        found |= {s: len(p) for s, p in longer.items() if len(s) > 1}
        front = longer
    return found


@pytest.mark.parametrize("percent", [0, 7, 10, 50, 100])
def test_split_is_fair_in_every_kind(spark, percent):
    rng = np.random.default_rng(6)
    # Made-up profiles: one kind has a third of all users, some users have no profile, some two versions.
    profile = [(i, None, None if i % 3 == 0 else "MF"[rng.integers(2)], None if i % 3 == 0 else int(rng.integers(0, 60)), "master", START) for i in range(2000)]
    profile += [(i, None, "F", 33, None, START + dt.timedelta(days=1)) for i in range(1, 60, 4)]
    profile = spark.createDataFrame(profile, SCHEMAS["user_profile"])
    members = spark.range(2300).withColumnRenamed("id", "user_id")
    found = audiences.split_audience(members.union(members.limit(50)), profile, percent)
    rows = found.collect()
    assert len(rows) == len({r.user_id for r in rows}) == 2300
    kinds = defaultdict(list)
    for r in rows:
        kinds[r.sex, r.education, r.age_band].append(r.arm == "control")
        kinds["all"].append(r.arm == "control")
    assert all(abs(sum(arms) - len(arms) * percent / 100) < 1 for arms in kinds.values())
    assert spark_rows(audiences.split_audience(members.orderBy(F.desc("user_id")), profile, percent)) == spark_rows(found)
    other = {r.user_id for r in audiences.split_audience(members, profile, percent, seed=2).where("arm = 'control'").collect()}
    assert percent in (0, 100) or other != {r.user_id for r in rows if r.arm == "control"}


def test_erasure_keeps_what_others_share(spark):
    # Made-up phones: the first belongs to user 1 alone, the second also to user 2, the third to nobody known.
    own, shared, unknown = "13900000001", "13900000002", "13900000003"
    profile = spark.createDataFrame([(1, f"86{own}", None, None, None, START), (1, shared, None, None, None, START),
                                     (2, shared, None, None, None, START), (2, None, None, None, None, START)], SCHEMAS["user_profile"])
    members = spark.createDataFrame([(1, 5, "k", "20260301", START), (2, None, None, "20260301", START)] * 2, SCHEMAS["membership"])
    log = spark.createDataFrame([(p, START, "a", None) for p in ("139-0000-0001", own, shared, unknown, "12")], SCHEMAS["phone_log"])
    users = spark.createDataFrame([(1,)], "user_id long")
    kept = audiences.without_users(users, members, profile, log)
    assert [df.columns for df in kept] == [members.columns, profile.columns, log.columns]
    assert [r.user_id for r in kept[0].collect()] == [2, 2] and [r.user_id for r in kept[1].collect()] == [2, 2]
    assert sorted(r.phone for r in kept[2].collect()) == ["12", shared, unknown]
