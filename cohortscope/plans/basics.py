"""The building blocks of the reports as standalone jobs over the raw tables.

Each job shows one source, sink, predicate, join, aggregate or column function
on whole tables, the way the larger jobs use it.  Most are a single Spark
call; they exist so each block can be run, explained and tested on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.functions.columns import label, space_tokens, text_map
from cohortscope.operators import cohorts as C
from cohortscope.operators import staff as S
from cohortscope.plans.staff import catalog_inputs
from cohortscope.session import checkpoint_root, ensure_database, fresh_dir, fresh_name
from cohortscope.sinks.tables import append_table, cached, create_table_like, export, replace_table
from cohortscope.sources.files import read_json, read_parquet
from cohortscope.sources.tables import read_table, table_path


def _t(spark, tables_dir, name):
    return read_table(spark, tables_dir, name)


# -- sources ---------------------------------------------------------------------------------------

def scan_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staff table read from the catalog by qualified name."""
    (staff,) = catalog_inputs(spark, tables_dir, ["staff"])
    return staff


def scan_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staff table read from Parquet files with the schema from the file footers."""
    return spark.read.load(table_path(tables_dir, "staff"))


def scan_json_files(spark: SparkSession, path: str) -> DataFrame:
    """JSON-lines files read with an inferred schema; unparsable lines land in
    ``_corrupt_record`` instead of failing the read."""
    return read_json(spark, path)


# -- sinks and reuse -------------------------------------------------------------------------------

def append_twice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff appended twice by position to a new table: appends are not idempotent,
    every run adds its rows again."""
    staff = _t(spark, tables_dir, "staff")
    ensure_database(spark, "results")
    table = f"results.{fresh_name('staff_appended')}"
    create_table_like(spark, table, staff.schema, fresh_dir(spark, "staff_appended"))
    append_table(staff, table)
    append_table(staff, table)
    return spark.table(table)


def replace_twice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People (staff id and name) saved twice to one catalog table: the second save
    replaces the first, so the table holds each row once."""
    people = _t(spark, tables_dir, "staff").select("id", F.col("user_name").alias("name"))
    ensure_database(spark, "results")
    table = f"results.{fresh_name('people')}"
    location = fresh_dir(spark, "people_table")
    replace_table(people, table, location)
    replace_table(people, table, location + "_2")
    return spark.table(table)


def json_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People written as JSON lines to a new folder and read back with their schema."""
    people = _t(spark, tables_dir, "staff").select("id", F.col("user_name").alias("name"))
    path = fresh_dir(spark, "people_json")
    export(people, "json", path)
    return read_json(spark, path, people.schema)


def parquet_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People written as Parquet to a new folder and read back."""
    people = _t(spark, tables_dir, "staff").select("id", F.col("user_name").alias("name"))
    path = fresh_dir(spark, "people_parquet")
    export(people, "parquet", path)
    return read_parquet(spark, path)


def sql_over_view(spark: SparkSession, tables_dir: str, min_id: int = 1) -> DataFrame:
    """A DataFrame named as a temporary view and queried in SQL with a bound parameter.

    The query is analysed when it is built, so the view is dropped again before
    returning and does not linger in the session.
    """
    view = fresh_name("people")
    _t(spark, tables_dir, "staff").select("id", F.col("user_name").alias("name")).createOrReplaceTempView(view)
    try:
        return spark.sql(f"SELECT name FROM {view} WHERE id > :min_id", args={"min_id": min_id})
    finally:
        spark.catalog.dropTempView(view)


def cached_reuse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active staff kept in memory for two consumers (a total and a per-type count);
    the kept data is released before returning."""
    checkpoint_root(spark)
    active = S.active_staff(_t(spark, tables_dir, "staff"))
    with cached(active) as kept:
        total = kept.agg(F.count(F.lit(1)).alias("cnt")).select(F.lit(None).cast("int").alias("user_type"), "cnt")
        by_type = kept.groupBy("user_type").agg(F.count(F.lit(1)).alias("cnt"))
        result = total.unionByName(by_type).checkpoint(eager=True)
    return result


# -- projections and predicates --------------------------------------------------------------------

def project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chosen columns of the group log, reordered and renamed."""
    return _t(spark, tables_dir, "group_log").select(
        "operate_user_name", "operate_user_id", F.col("group_type").alias("type"), "created")


def filter_equal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active staff (``user_status = 1``)."""
    return _t(spark, tables_dir, "staff").where(F.col("user_status") == 1)


def filter_greater(spark: SparkSession, tables_dir: str, min_id: int = 1) -> DataFrame:
    """Staff with an id strictly above ``min_id``."""
    return _t(spark, tables_dir, "staff").where(F.col("id") > min_id)


def filter_since(spark: SparkSession, tables_dir: str, since: str = S.DEFAULT_SINCE) -> DataFrame:
    """Groups created at or after ``since`` (no upper bound)."""
    return _t(spark, tables_dir, "group_log").where(F.col("created") >= S.ts(since))


def filter_in(spark: SparkSession, tables_dir: str, since: str = S.DEFAULT_SINCE, types=(1, 2)) -> DataFrame:
    """Groups created since ``since`` whose type is in ``types``."""
    return S.groups_since(_t(spark, tables_dir, "group_log"), since, types)


def filter_range(spark: SparkSession, tables_dir: str, lo: int = 10, hi: int = 20) -> DataFrame:
    """Profile rows with ``lo <= age < hi``."""
    age = F.col("age")
    return _t(spark, tables_dir, "user_profile").where((age >= lo) & (age < hi))


def filter_prefix(spark: SparkSession, tables_dir: str, prefix: str = "王") -> DataFrame:
    """Staff whose name starts with ``prefix`` (exact, case-sensitive)."""
    return _t(spark, tables_dir, "staff").where(F.col("user_name").startswith(prefix))


def filter_contains(spark: SparkSession, tables_dir: str, needle: str = "a") -> DataFrame:
    """Text lines holding ``needle`` as a case-sensitive substring."""
    return _t(spark, tables_dir, "text_lines").where(F.col("value").contains(needle))


def cohort_slices(spark: SparkSession, tables_dir: str, day: str = C.DEFAULT_DAY,
                  keys=C.DEFAULT_KEYS) -> DataFrame:
    """Membership rows of each chosen key on the day, with the key kept as a column."""
    return C.select_cohort(_t(spark, tables_dir, "membership"), day, keys) \
        .select("group_key", "user_id", "group_id")


# -- joins -------------------------------------------------------------------------------------------

def join_on_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group log rows with their operator's staff row, joined on differently named keys."""
    g = _t(spark, tables_dir, "group_log").select("group_id", "operate_user_id", "operate_user_name")
    s = _t(spark, tables_dir, "staff").select("id", "user_name", "dep_id")
    return g.join(s, g["operate_user_id"] == s["id"], "inner")


def join_using(spark: SparkSession, tables_dir: str, day: str = C.DEFAULT_DAY, keys=C.DEFAULT_KEYS) -> DataFrame:
    """Chosen members of the day joined to profiles on ``user_id`` (one key column kept)."""
    members = C.select_cohort(_t(spark, tables_dir, "membership"), day, keys).select("user_id", "group_id")
    profile = _t(spark, tables_dir, "user_profile").select("user_id", "phone", "sex", "age", "education")
    return members.join(profile, "user_id", "inner")


def join_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff with department and job title names; rows without both drop out."""
    staff = _t(spark, tables_dir, "staff").select("id", "user_name", "dep_id", "jobs_id")
    return (staff.join(S.departments(_t(spark, tables_dir, "department")), "dep_id")
                 .join(S.job_titles(_t(spark, tables_dir, "job_title")), "jobs_id")
                 .select("id", "user_name", "dep_id", "dep_name", "jobs_id", "sta_name"))


def join_back(spark: SparkSession, tables_dir: str, day: str = C.DEFAULT_DAY, keys=C.DEFAULT_KEYS) -> DataFrame:
    """Chosen membership rows joined back to the chosen users' profiles."""
    membership, profile = _t(spark, tables_dir, "membership"), _t(spark, tables_dir, "user_profile")
    members = C.select_cohort(membership, day, keys).select("user_id", "group_id")
    base = C.cohort_members(C.select_cohort(membership, day, keys), profile) \
        .select("user_id", "sex", "age", "education")
    return members.join(base, "user_id")


# -- aggregates, sorts, limits --------------------------------------------------------------------

def count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of membership rows."""
    return _t(spark, tables_dir, "membership").agg(F.count(F.lit(1)).alias("cnt"))


def sum_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of the planned audiences as a 64-bit integer (NULL when there is none)."""
    return _t(spark, tables_dir, "campaign_log").agg(F.sum(F.col("target_count").cast("bigint")).alias("total"))


def count_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff per user type; NULL is a group of its own."""
    return _t(spark, tables_dir, "staff").groupBy("user_type").agg(F.count(F.lit(1)).alias("cnt"))


def count_by_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group log rows per (operator name, operator id)."""
    return _t(spark, tables_dir, "group_log").groupBy("operate_user_name", "operate_user_id") \
        .agg(F.count(F.lit(1)).alias("cnt"))


def order_by_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups per operator id, most active first; ties ordered by id."""
    return _t(spark, tables_dir, "group_log").groupBy("operate_user_id") \
        .agg(F.count(F.lit(1)).alias("cnt")).orderBy(F.desc("cnt"), "operate_user_id")


def limit_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` staff rows by id (a preview with repeatable rows)."""
    return S.first_rows_by_id(_t(spark, tables_dir, "staff"), n)


# -- column functions --------------------------------------------------------------------------------

def scale_values(spark: SparkSession, tables_dir: str, factor: int = 3) -> DataFrame:
    """Planned audience of every status row times ``factor`` as a 64-bit integer."""
    return _t(spark, tables_dir, "campaign_log").select(
        "activity_id", (F.col("target_count").cast("bigint") * factor).alias("scaled"))


def label_values(spark: SparkSession, tables_dir: str, text: str = "Name: ") -> DataFrame:
    """Every staff name with a text label in front; a NULL name is written ``null``."""
    return _t(spark, tables_dir, "staff").select("id", label("user_name", text).alias("label"))


def split_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per space-separated token of every line (trailing empty tokens dropped)."""
    return _t(spark, tables_dir, "text_lines").select(
        "path", "line_no", F.posexplode(space_tokens("value")).alias("pos", "word"))


def row_to_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff name and type packed into one map of text values."""
    return _t(spark, tables_dir, "staff").select("id", text_map("user_name", "user_type").alias("attrs"))



def requested_key_rows(spark: SparkSession, tables_dir: str, day: str = C.DEFAULT_DAY,
                       keys=C.DEFAULT_KEYS) -> DataFrame:
    """Membership rows of the day for each requested key, keys with no rows included.

    The requested keys are a local list distributed as a one-column frame
    (its size is that of the parameter list) and joined to the day's rows.
    """
    wanted = spark.createDataFrame([(str(k),) for k in keys], "group_key string")
    counts = C.select_cohort(_t(spark, tables_dir, "membership"), day, keys) \
        .groupBy("group_key").agg(F.count(F.lit(1)).alias("rows"))
    return wanted.join(counts, "group_key", "left") \
        .select("group_key", F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"))
