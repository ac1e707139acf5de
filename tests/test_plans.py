"""Physical plans: pruning, pushdown, single scans and no Python where it is not needed."""

import uuid

import pytest

from cohortscope.plans import membership
from cohortscope.plans.catalog import JOBS
from cohortscope.sinks.tables import write_partitions
from cohortscope.sources.tables import read_table
from sessions import tables_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _nodes(plan):
    """All nodes of a physical plan, looking inside adaptive and query-stage wrappers."""
    out, todo = [], [plan]
    while todo:
        node = todo.pop()
        out.append(node)
        for attr in ("executedPlan", "plan"):
            if node.nodeName() in ("AdaptiveSparkPlan", "ShuffleQueryStage", "BroadcastQueryStage") \
                    and hasattr(node, attr):
                try:
                    todo.append(getattr(node, attr)())
                except Exception:
                    pass
        children = node.children()
        for i in range(children.size()):
            todo.append(children.apply(i))
    return out


def test_snapshot_read_prunes_to_one_partition(spark, scratch_dir):
    path = f"{scratch_dir}/membership_by_dt_{uuid.uuid4().hex[:6]}"
    write_partitions(read_table(spark, tables_dir("sf0.001"), "membership"), path, ["dt"])
    df = membership.read_snapshot_day(spark, path, "20260317")
    text = plan_text(df)
    assert "PartitionFilters: [isnotnull(dt" in text and "20260317" in text
    df.collect()
    qe = df._jdf.queryExecution().executedPlan()
    read = [n for n in _nodes(qe) if n.nodeName().startswith("Scan parquet")]
    assert read, "no parquet scan"
    files = read[0].metrics().get("numFiles").get().value()
    days = spark.read.parquet(path).select("dt").distinct().count()
    assert days > 1 and 0 < files < days


@pytest.mark.parametrize("name", [ "group_creator_report",
                                  "membership_changes", "phone_sessions", "heavy_phones_topk", "campaign_reach",
                                  "word_count", "people_json_flatten"])
def test_no_python_in_plans(spark, name):
    text = plan_text(JOBS[name](spark, tables_dir("sf0.001")))
    assert "EvalPython" not in text and "PythonUDF" not in text and "MapInPandas" not in text


def test_nfc_runs_as_arrow_batches(spark):
    text = plan_text(JOBS["word_frequency_normalized"](spark, tables_dir("sf0.001")))
    assert "ArrowEvalPython" in text and "BatchEvalPython" not in text
