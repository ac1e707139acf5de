"""Many campaigns that share one large target group: right counts, and no row per campaign and member."""

import datetime as dt

import pytest

from cohortscope.operators import campaigns, targeting
from cohortscope.sources.tables import SCHEMAS
from compare import most_rows, spark_rows

START = dt.datetime(2026, 3, 1)
MINUTE = dt.timedelta(minutes=1)
CAMPAIGNS, USERS = 150, 200


@pytest.fixture(scope="module")
def tables(spark):
    # Made-up logs: all campaigns start before noon for group 1, all its users open a push and pay twice at noon.
    noon = START + 720 * MINUTE
    log = [(i, 1, 1, "n", START + i * MINUTE, 1, "finished", 5, START) for i in range(CAMPAIGNS)]
    members = [(u, 1, "k", "20260301", START) for u in range(USERS)]
    profile = [(u, f"139{u:08d}", None, None, None, START) for u in range(USERS)]
    actions = [(f"139{u:08d}", noon, action, None) for u in range(USERS) for action in ("push_open", "pay", "pay")]
    return [spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in
            (("campaign_log", log), ("membership", members), ("user_profile", profile), ("phone_log", actions))]


def test_push_response_of_a_shared_group(tables):
    found = campaigns.push_response(*tables)
    assert spark_rows(found) == sorted(((i, 1, "20260301", USERS, USERS, 1.0) for i in range(CAMPAIGNS)), key=repr)
    assert most_rows(found) < CAMPAIGNS * USERS / 4


def test_payments_of_a_shared_group(tables):
    found = targeting.pay_attribution(*tables)
    assert spark_rows(found) == [(CAMPAIGNS - 1, 2 * USERS, USERS)]
    assert most_rows(found) < CAMPAIGNS * USERS / 4
