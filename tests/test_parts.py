"""Large tables are dealt into parts that follow their size, whatever the session's number of shuffle partitions."""

import re

import pytest

from cohortscope.operators import campaigns, uplift
from cohortscope.sources import tables
from cohortscope.streaming import push_matches
from sessions import tables_dir


@pytest.fixture
def read(spark, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_PART", 500)
    return lambda *names: [tables.read_table(spark, tables_dir("sf0.001"), name) for name in names]


def most_parts(df):
    return max(map(int, re.findall(r"hashpartitioning\(.*?, (\d+)\)", df._jdf.queryExecution().executedPlan().toString())))


def test_reach_follows_the_table(read):
    log, members = read("campaign_log", "membership")
    assert most_parts(campaigns.reach(log, members)) == members.count() // 500 + 1


def test_uplift_follows_the_table(read):
    log, members, profile, actions = read("campaign_log", "membership", "user_profile", "phone_log")
    assert most_parts(uplift.uplift(log, members, profile, actions)) == members.count() // 500 + 1


def test_live_audience_follows_the_table(read):
    members, profile = read("membership", "user_profile")
    assert most_parts(push_matches.audience(members, profile)) == members.count() // 500 + 1
