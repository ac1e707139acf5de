"""Staff activity operators: who created user groups and ran push campaigns.

The logs are large and a few robot accounts own a big share of the rows, so
every report aggregates the log per operator first (partial aggregation
collapses a hot operator map-side) and only then joins the small staff and
lookup tables.  Lookup joins are plain equi-joins: the planner broadcasts
them when their measured size is small and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SINCE = "2026-01-01 00:00:00"


def ts(value: str):
    return F.lit(value).cast("timestamp_ntz")


def active_staff(staff: DataFrame) -> DataFrame:
    return staff.where(F.col("user_status") == 1)


def departments(department: DataFrame) -> DataFrame:
    return department.select(F.col("id").alias("dep_id"), "dep_name")


def job_titles(job_title: DataFrame) -> DataFrame:
    return job_title.select(F.col("id").alias("jobs_id"), "sta_name")


def groups_since(group_log: DataFrame, since: str, types) -> DataFrame:
    return group_log.where((F.col("created") >= ts(since)) & F.col("group_type").isin(list(types)))


def group_creator_counts(group_log: DataFrame, staff: DataFrame, department: DataFrame,
                         job_title: DataFrame, since: str = DEFAULT_SINCE, types=(1, 2)) -> DataFrame:
    """Groups created per (operator name, operator id) by active staff, with department
    and job title; pairs whose lookups fail drop out.  Sorted by count, descending."""
    counts = groups_since(group_log, since, types) \
        .groupBy("operate_user_name", "operate_user_id").agg(F.count(F.lit(1)).alias("cnt"))
    people = active_staff(staff).select(F.col("id").alias("operate_user_id"), "dep_id", "jobs_id")
    return (counts.join(people, "operate_user_id")
                  .join(departments(department), "dep_id")
                  .join(job_titles(job_title), "jobs_id")
                  .select("operate_user_name", "operate_user_id", "cnt", "dep_id", "dep_name",
                          "jobs_id", "sta_name")
                  .orderBy(F.desc("cnt")))


def campaign_creator_counts(campaign_log: DataFrame, staff: DataFrame, department: DataFrame,
                            since: str = DEFAULT_SINCE, business_type: int = 1) -> DataFrame:
    """Distinct campaigns per (operator id, operator name) of active staff, with department."""
    counts = (campaign_log
              .where((F.col("execute_start_time") >= ts(since)) & (F.col("business_type") == business_type))
              .groupBy("operate_user_id", "operate_user_name")
              .agg(F.count_distinct("activity_id").alias("cnt")))
    people = active_staff(staff).select(F.col("id").alias("operate_user_id"), "dep_id")
    return (counts.join(people, "operate_user_id")
                  .join(departments(department), "dep_id")
                  .select("operate_user_id", "operate_user_name", "cnt", "dep_id", "dep_name")
                  .orderBy(F.desc("cnt")))


def department_rollup(group_log: DataFrame, staff: DataFrame, since: str = DEFAULT_SINCE,
                      types=(1, 2)) -> DataFrame:
    """Groups and distinct operators per (department, job title), per department and overall."""
    people = active_staff(staff).select(F.col("id").alias("operate_user_id"), "dep_id", "jobs_id")
    per_operator = groups_since(group_log, since, types).groupBy("operate_user_id").agg(F.count(F.lit(1)).alias("_n"))
    agg = per_operator.join(people, "operate_user_id").rollup("dep_id", "jobs_id").agg(
        F.grouping_id().alias("_g"),
        F.sum("_n").alias("groups"),
        F.count(F.lit(1)).alias("operators"),
    )
    level = F.when(F.col("_g") == 0, "dep_job").when(F.col("_g") == 1, "dep").otherwise("all")
    return agg.select(level.alias("level"), "dep_id", "jobs_id", "groups", "operators")


def operator_rank(group_log: DataFrame, staff: DataFrame, department: DataFrame,
                  since: str = DEFAULT_SINCE, types=(1, 2), k: int = 3) -> DataFrame:
    """Top-k operators by groups created within each department, ties kept.

    The window is partitioned by department over per-operator counts, so a
    partition holds at most the operators of one department.
    """
    counts = groups_since(group_log, since, types).groupBy("operate_user_id") \
        .agg(F.count(F.lit(1)).alias("cnt"))
    people = active_staff(staff).select(F.col("id").alias("operate_user_id"), "dep_id")
    ranked = (counts.join(people, "operate_user_id")
                    .join(departments(department), "dep_id")
                    .withColumn("rank", F.rank().over(Window.partitionBy("dep_id").orderBy(F.desc("cnt")))))
    return ranked.where(F.col("rank") <= k) \
        .select("dep_id", "dep_name", "operate_user_id", "cnt", F.col("rank").cast("int").alias("rank"))


def operator_daily(group_log: DataFrame) -> DataFrame:
    """Groups per operator per day and the rolling seven-day total.

    The window runs over per-(operator, day) counts, so one operator's
    partition holds at most one row per calendar day.
    """
    daily = (group_log.where(F.col("created").isNotNull())
             .groupBy("operate_user_id", F.to_date("created").alias("day"))
             .agg(F.count(F.lit(1)).alias("groups")))
    w = Window.partitionBy("operate_user_id").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.withColumn("rolling_7d", F.sum("groups").over(w))


def daily_creator_snapshot(group_log: DataFrame, staff: DataFrame, department: DataFrame,
                           job_title: DataFrame, first_day: str, last_day: str,
                           types=(1, 2), window_days: int = 30) -> DataFrame:
    """The group creator report as of each day D in [first_day, last_day], counting
    rows created in [D - (window_days - 1), D + 1).

    Rows are first counted per (creation date, name, id); each such count is
    then copied to the at most ``window_days`` report days it belongs to.
    """
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    per_day = (group_log.where(F.col("group_type").isin(list(types)) & F.col("created").isNotNull())
               .groupBy(F.to_date("created").alias("c_day"), "operate_user_name", "operate_user_id")
               .agg(F.count(F.lit(1)).alias("n")))
    lo = F.greatest(F.col("c_day"), first)
    hi = F.least(F.date_add(F.col("c_day"), window_days - 1), last)
    spread = (per_day.where(lo <= hi)
              .select(F.explode(F.sequence(lo, hi)).alias("day"), "operate_user_name",
                      "operate_user_id", "n"))
    counts = spread.groupBy("day", "operate_user_name", "operate_user_id").agg(F.sum("n").alias("cnt"))
    people = active_staff(staff).select(F.col("id").alias("operate_user_id"), "dep_id", "jobs_id")
    return (counts.join(people, "operate_user_id")
                  .join(departments(department), "dep_id")
                  .join(job_titles(job_title), "jobs_id")
                  .select("day", "operate_user_name", "operate_user_id", "cnt", "dep_id", "dep_name",
                          "jobs_id", "sta_name"))


def role_counts(staff_role: DataFrame, staff: DataFrame) -> DataFrame:
    """Role assignments counted by (badge, gender), by badge and by gender."""
    joined = staff_role.select("user_id").join(
        staff.select(F.col("id").alias("user_id"), "badge_no", "gender"), "user_id")
    agg = joined.groupingSets([["badge_no", "gender"], ["badge_no"], ["gender"]], "badge_no", "gender") \
        .agg(F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("cnt"))
    level = F.when(F.col("_g") == 0, "badge_gender").when(F.col("_g") == 1, "badge").otherwise("gender")
    return agg.select(level.alias("level"), "badge_no", "gender", "cnt")


def role_holders(staff_role: DataFrame, staff: DataFrame, department: DataFrame) -> DataFrame:
    """Distinct staff, and active staff, holding each role in each department."""
    joined = staff_role.select("user_id", "role_id").join(
        staff.select(F.col("id").alias("user_id"), "dep_id", "user_status"), "user_id")
    agg = joined.groupBy("role_id", "dep_id").agg(
        F.count_distinct("user_id").alias("holders"),
        F.count_distinct(F.when(F.col("user_status") == 1, F.col("user_id"))).alias("active_holders"),
    )
    return agg.join(departments(department), "dep_id", "left") \
        .select("role_id", "dep_id", "dep_name", "holders", "active_holders")


def _operator_rows(group_log: DataFrame, campaign_log: DataFrame) -> DataFrame:
    return group_log.select("operate_user_id", "operate_user_name").unionByName(
        campaign_log.select("operate_user_id", "operate_user_name"))


def name_variants(group_log: DataFrame, campaign_log: DataFrame) -> DataFrame:
    """Operator ids seen under two or more distinct names (as stored) in either log."""
    agg = _operator_rows(group_log, campaign_log).groupBy("operate_user_id").agg(
        F.array_sort(F.collect_set("operate_user_name")).alias("names"),
        F.count(F.lit(1)).alias("rows"),
    ).withColumn("n_names", F.size("names").cast("bigint"))
    return agg.where(F.col("n_names") >= 2).select("operate_user_id", "names", "n_names", "rows")


def inactive(staff: DataFrame, group_log: DataFrame, campaign_log: DataFrame,
             since: str = DEFAULT_SINCE) -> DataFrame:
    """Active staff with no group created and no campaign started since ``since``."""
    busy = group_log.where(F.col("created") >= ts(since)).select(F.col("operate_user_id").alias("id")) \
        .unionByName(campaign_log.where(F.col("execute_start_time") >= ts(since))
                     .select(F.col("operate_user_id").alias("id"))).distinct()
    return active_staff(staff).join(busy, "id", "left_anti").select("id", "user_name", "dep_id")


def orphan_activity(group_log: DataFrame, campaign_log: DataFrame, staff: DataFrame) -> DataFrame:
    """Log rows whose operator id is not a staff id, per log and operator."""
    # An anti join would be moved below the aggregation, where a busy operator still has all its rows.
    ids = staff.select(F.col("id").alias("operate_user_id"), F.lit(True).alias("_known"))
    rows = (group_log.select(F.lit("group_log").alias("source"), "operate_user_id", F.col("created").alias("t"))
            .unionByName(campaign_log.select(F.lit("campaign_log").alias("source"), "operate_user_id",
                                             F.col("updated_at").alias("t"))))
    return (rows.groupBy("source", "operate_user_id")
                .agg(F.count(F.lit(1)).alias("rows"), F.min("t").alias("first_seen"), F.max("t").alias("last_seen"))
                .join(ids, "operate_user_id", "left").where(F.col("_known").isNull())
                .select("source", "operate_user_id", "rows", "first_seen", "last_seen"))


def activity_combined(staff: DataFrame, group_log: DataFrame, campaign_log: DataFrame,
                      since: str = DEFAULT_SINCE) -> DataFrame:
    """Groups and distinct campaigns per staff or operator id since ``since``, zeros filled."""
    groups = group_log.where(F.col("created") >= ts(since)).groupBy(F.col("operate_user_id").alias("id")) \
        .agg(F.count(F.lit(1)).alias("groups"))
    camps = campaign_log.where(F.col("execute_start_time") >= ts(since)) \
        .groupBy(F.col("operate_user_id").alias("id")).agg(F.count_distinct("activity_id").alias("campaigns"))
    people = staff.select("id", "user_name", "dep_id", F.lit(True).alias("_in"))
    out = people.join(groups, "id", "full").join(camps, "id", "full")
    return out.select(
        "id",
        F.coalesce(F.col("_in"), F.lit(False)).alias("in_staff"),
        "user_name", "dep_id",
        F.coalesce(F.col("groups"), F.lit(0)).cast("bigint").alias("groups"),
        F.coalesce(F.col("campaigns"), F.lit(0)).cast("bigint").alias("campaigns"),
    )


def group_size_with_creator(day_rows: DataFrame, group_log: DataFrame, staff: DataFrame,
                            department: DataFrame) -> DataFrame:
    """Each group's distinct members on the day next to its definition, creator and department."""
    sizes = day_rows.where(F.col("group_id").isNotNull()).groupBy("group_id") \
        .agg(F.count_distinct("user_id").alias("members"))
    defs = group_log.select("group_id", "group_name", "group_type", "created", "operate_user_id")
    creators = staff.select(F.col("id").alias("operate_user_id"), F.col("user_name").alias("creator_name"),
                            "dep_id")
    return (sizes.join(defs, "group_id", "left")
                 .join(creators, "operate_user_id", "left")
                 .join(departments(department), "dep_id", "left")
                 .select("group_id", "members", "group_name", "group_type", "created",
                         "operate_user_id", "creator_name", "dep_name"))


def first_rows_by_id(staff: DataFrame, n: int) -> DataFrame:
    """The ``n`` rows with the smallest id (a top-n, not an arbitrary sample)."""
    return staff.orderBy("id").limit(n)


def active_summary(staff: DataFrame, n: int = 200) -> DataFrame:
    """Among the first ``n`` staff rows by id, the active ones with a label and a name/type map.

    The limit comes before the status filter, so fewer than ``n`` rows may remain.
    """
    from cohortscope.functions.columns import label, text_map
    first = first_rows_by_id(staff, n)
    return first.where(F.col("user_status") == 1).select(
        "id", "user_type", label("user_name", "user_name:").alias("label"),
        text_map("user_name", "user_type").alias("attrs"))


def daily_campaign_snapshot(campaign_log: DataFrame, staff: DataFrame, department: DataFrame,
                            first_day: str, last_day: str, business_type: int = 1,
                            window_days: int = 30) -> DataFrame:
    """The campaign creator report as of each day D in [first_day, last_day]: distinct
    campaigns per (operator id, name) started in [D - (window_days - 1), D + 1).

    Status rows are first reduced to distinct (activity, operator, start date);
    each is then copied to the at most ``window_days`` report days it counts for.
    """
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    starts = (campaign_log.where((F.col("business_type") == business_type)
                                 & F.col("execute_start_time").isNotNull())
              .select("activity_id", "operate_user_id", "operate_user_name",
                      F.to_date("execute_start_time").alias("s_day")).distinct())
    lo = F.greatest(F.col("s_day"), first)
    hi = F.least(F.date_add(F.col("s_day"), window_days - 1), last)
    spread = starts.where(lo <= hi).select(F.explode(F.sequence(lo, hi)).alias("day"), "activity_id",
                                           "operate_user_id", "operate_user_name")
    counts = spread.groupBy("day", "operate_user_id", "operate_user_name") \
        .agg(F.count_distinct("activity_id").alias("cnt"))
    people = active_staff(staff).select(F.col("id").alias("operate_user_id"), "dep_id")
    return (counts.join(people, "operate_user_id").join(departments(department), "dep_id")
                  .select("day", "operate_user_id", "operate_user_name", "cnt", "dep_id", "dep_name"))


def operator_reach(day_rows: DataFrame, group_log: DataFrame) -> DataFrame:
    """Per operator: groups they created that have members on the day, and the distinct
    users those groups hold together (a user in two of their groups counts once)."""
    owners = group_log.select("group_id", "operate_user_id")
    rows = day_rows.where(F.col("group_id").isNotNull()).select("group_id", "user_id").join(owners, "group_id")
    per_user = rows.groupBy("operate_user_id", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    users = per_user.groupBy("operate_user_id").agg(F.count(F.lit(1)).alias("users"))
    groups = rows.select("operate_user_id", "group_id").distinct().groupBy("operate_user_id") \
        .agg(F.count(F.lit(1)).alias("groups"))
    return groups.join(users, "operate_user_id").select("operate_user_id", "groups", "users")
