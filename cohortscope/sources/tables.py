"""Declared schemas of the raw tables and readers for a folder of Parquet tables.

Every table is read with its declared schema, never an inferred one, so a
file with a drifted column type fails loudly instead of changing results.
A tables folder holds one ``<name>.parquet`` (file or folder) per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TS = T.TimestampNTZType()
ROWS_PER_PART = 250_000

SCHEMAS: dict[str, T.StructType] = {
    "membership": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("group_id", T.LongType()),
        T.StructField("group_key", T.StringType()),
        T.StructField("dt", T.StringType()),
        T.StructField("loaded_at", _TS),
    ]),
    "user_profile": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("phone", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("education", T.StringType()),
        T.StructField("updated_at", _TS),
    ]),
    "staff": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("badge_no", T.StringType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("user_status", T.IntegerType()),
        T.StructField("user_type", T.IntegerType()),
        T.StructField("dep_id", T.LongType()),
        T.StructField("jobs_id", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("mobile", T.StringType()),
    ]),
    "staff_daily": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("user_status", T.IntegerType()),
        T.StructField("user_type", T.IntegerType()),
        T.StructField("dep_id", T.LongType()),
        T.StructField("jobs_id", T.LongType()),
        T.StructField("dt", T.StringType()),
        T.StructField("loaded_at", _TS),
    ]),
    "department": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("dep_name", T.StringType()),
    ]),
    "job_title": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("sta_name", T.StringType()),
    ]),
    "staff_role": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("role_id", T.LongType()),
        T.StructField("created", _TS),
    ]),
    "group_log": T.StructType([
        T.StructField("group_id", T.LongType()),
        T.StructField("group_key", T.StringType()),
        T.StructField("group_name", T.StringType()),
        T.StructField("group_type", T.IntegerType()),
        T.StructField("operate_user_id", T.LongType()),
        T.StructField("operate_user_name", T.StringType()),
        T.StructField("created", _TS),
    ]),
    "campaign_log": T.StructType([
        T.StructField("activity_id", T.LongType()),
        T.StructField("group_id", T.LongType()),
        T.StructField("operate_user_id", T.LongType()),
        T.StructField("operate_user_name", T.StringType()),
        T.StructField("execute_start_time", _TS),
        T.StructField("business_type", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("target_count", T.IntegerType()),
        T.StructField("updated_at", _TS),
    ]),
    "phone_log": T.StructType([
        T.StructField("phone", T.StringType()),
        T.StructField("log_time", _TS),
        T.StructField("action", T.StringType()),
        T.StructField("detail", T.StringType()),
    ]),
    "people_raw": T.StructType([T.StructField("value", T.StringType())]),
    "text_lines": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table of a tables folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def parts_for(table: DataFrame) -> int:
    """How many parts to deal the rows of a raw table into, so that the memory a task needs does not grow with the table.

    Only Parquet footers are read for the count.
    """
    return table.count() // ROWS_PER_PART + 1


def register_catalog_tables(spark: SparkSession, tables_dir: str, names: list[str],
                            database: str) -> dict[str, str]:
    """Expose raw Parquet tables as external catalog tables ``database.name``.

    Returns the qualified name of each table.  Existing definitions are
    replaced, the data files are never touched.
    """
    from cohortscope.session import ensure_database
    ensure_database(spark, database)
    qualified = {}
    for name in names:
        full = f"{database}.{name}"
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in SCHEMAS[name].fields)
        spark.sql(f"DROP TABLE IF EXISTS {full}")
        spark.sql(
            f"CREATE TABLE {full} ({ddl}) USING parquet "
            f"LOCATION '{table_path(tables_dir, name)}'"
        )
        qualified[name] = full
    return qualified
