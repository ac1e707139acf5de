"""Push open scores: coverage, examples worked out by hand, and ranking of made-up users."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortscope.operators.profiles import clean_profile
from cohortscope.operators.push_scores import contact_examples, open_scores
from cohortscope.plans import audience
from cohortscope.sources.tables import read_table
from sessions import tables_dir

CAMPAIGNS = ("activity_id long, group_id long, operate_user_id long, operate_user_name string, execute_start_time timestamp_ntz, "
             "business_type int, status string, target_count int, updated_at timestamp_ntz")
MEMBERS = "user_id long, group_id long, group_key string, dt string, loaded_at timestamp_ntz"
PROFILE = "user_id long, phone string, sex string, age int, education string, updated_at timestamp_ntz"
PHONES = "phone string, log_time timestamp_ntz, action string, detail string"


def at(day: int, hour: int = 9) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour)


def made_up(spark, users=60, days=(2, 6, 10, 16)):
    # Made-up users who are all reached on the same days; those with an even id open every push.
    campaigns = [(d, 1, 1, "x", at(d), 1, "finished", 10, at(d)) for d in days]
    members = [(u, 1, "k", f"202603{d:02d}", None) for u in range(users) for d in days]
    people = [(u, f"138{u:08d}", None, 30, None, None) for u in range(users)]
    log = [(f"138{u:08d}", at(d, 12), "push_open" if u % 2 == 0 else "login", None) for u in range(users) for d in days]
    return [spark.createDataFrame(rows, schema) for rows, schema in
            ((campaigns, CAMPAIGNS), (members, MEMBERS), (people, PROFILE), (log, PHONES))]


def test_examples_see_only_the_past(spark):
    found = contact_examples(*made_up(spark, users=2), "20260317", history_days=7).orderBy("user_id", "date").collect()
    seen = [(r.user_id, r.date.day, r.past_opens, r.past_actions, r.past_contacts, r.opened) for r in found]
    assert seen == [
        (0, 2, 0, 0, 0, True), (0, 6, 1, 1, 1, True), (0, 10, 1, 1, 1, True), (0, 16, 1, 1, 1, None), (0, 17, 2, 2, 2, None),
        (1, 2, 0, 0, 0, False), (1, 6, 0, 1, 1, False), (1, 10, 0, 1, 1, False), (1, 16, 0, 1, 1, None), (1, 17, 0, 2, 2, None),
    ]


def test_habitual_openers_come_first(spark):
    scores = {r.user_id: r.score for r in open_scores(contact_examples(*made_up(spark), "20260317"), "20260317").collect()}
    assert len(scores) == 60
    assert min(s for u, s in scores.items() if u % 2 == 0) > 0.5 > max(s for u, s in scores.items() if u % 2)


def test_without_campaigns_every_score_is_zero(spark):
    campaigns, *others = made_up(spark, users=3)
    found = open_scores(contact_examples(campaigns.limit(0), *others, "20260317"), "20260317").collect()
    assert sorted((r.user_id, r.score) for r in found) == [(0, 0.0), (1, 0.0), (2, 0.0)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_profiled_user_has_one_score(spark, scale):
    found = audience.push_open_scores(spark, tables_dir(scale)).cache()
    users = clean_profile(read_table(spark, tables_dir(scale), "user_profile")).count()
    assert found.count() == users == found.select("user_id").distinct().count()
    assert found.where(F.col("score").isNull() | ~F.col("score").between(0, 1)).count() == 0
