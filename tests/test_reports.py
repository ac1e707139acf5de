"""What jobs do besides returning rows, and how their plans treat hot operators."""

import uuid

import pytest
from cohortscope.plans import activity, staff
from cohortscope.session import ensure_database, fresh_dir
from cohortscope.sinks.tables import create_table_like
from cohortscope.sources.tables import read_table
from compare import spark_rows
from sessions import tables_dir
from test_plans import plan_text


@pytest.mark.parametrize("job", [staff.group_creator_report, staff.campaign_creator_report])
def test_reports_are_appended_by_position(spark, job):
    first = job(spark, tables_dir("sf0.01"))
    ensure_database(spark, "results")
    table = f"results.history_{uuid.uuid4().hex[:8]}"
    renamed = first.toDF(*[f"c{i}" for i in range(len(first.columns))])
    create_table_like(spark, table, renamed.schema, fresh_dir(spark, "history"))
    for _ in range(2):
        job(spark, tables_dir("sf0.01"), result_table=table)
    rows = spark_rows(first)
    assert rows and spark_rows(spark.table(table)) == sorted(rows * 2, key=rows.index)
    # What is returned are the appended rows, not a second run of the report.
    assert "Join" not in plan_text(first) and "Aggregate" not in plan_text(first)


@pytest.mark.parametrize("job", [staff.department_activity_rollup, staff.inactive_operators, staff.orphan_operator_activity,
                                 activity.campaign_daily_by_department])
def test_operators_are_reduced_before_staff_is_joined(spark, job):
    text = plan_text(job(spark, tables_dir("sf0.01"))).split("== Initial Plan ==")[-1]
    assert "HashAggregate(keys=[" in text[text.index("Join"):]
