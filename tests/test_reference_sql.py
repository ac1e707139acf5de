"""Every job with reference SQL returns the same rows as DuckDB on the same tables.

Runs at the two small scales and on the table copy that is full of NULLs,
repeated rows and repeated keys.
"""

import pytest

from cohortscope.plans.catalog import JOBS
from cohortscope.plans.reference_sql import available, reference_sql

from compare import assert_same, duck
from sessions import tables_dir

SCALES = ["sf0.001", "sf0.01", "odd"]
NAMES = [n for n in available() if n in JOBS]


@pytest.fixture(scope="module")
def cons():
    return {s: duck(tables_dir(s)) for s in SCALES}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, cons, name, scale):
    df = JOBS[name](spark, tables_dir(scale))
    assert_same(df, cons[scale], reference_sql(name))


DUCK_TO_SPARK = {"BIGINT": "bigint", "INTEGER": "int", "VARCHAR": "string", "DOUBLE": "double",
                 "BOOLEAN": "boolean", "DATE": "date", "TIMESTAMP": "timestamp_ntz"}


def duck_type(t: str) -> str:
    t = str(t)
    if t.endswith("[]"):
        return f"array<{duck_type(t[:-2])}>"
    if t.startswith("MAP("):
        k, v = t[4:-1].split(", ")
        return f"map<{duck_type(k)},{duck_type(v)}>"
    return DUCK_TO_SPARK.get(t, t)


@pytest.mark.parametrize("name", NAMES)
def test_column_types_match_reference_sql(spark, cons, name):
    df = JOBS[name](spark, tables_dir("sf0.001"))
    rel = cons["sf0.001"].sql(reference_sql(name))
    want = [duck_type(t) for t in rel.types]
    got = [f.dataType.simpleString() for f in df.schema.fields]
    assert got == want
