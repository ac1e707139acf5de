"""Profile jobs: keyed upsert, canonical cleaning and rule validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.operators import profiles as P
from cohortscope.session import fresh_dir
from cohortscope.sinks.tables import VersionedTable
from cohortscope.sources.tables import SCHEMAS, read_table


def upsert_profiles(spark: SparkSession, incoming: DataFrame, target: str) -> DataFrame:
    """Merge ``incoming`` profile rows into the user-keyed table at ``target``.

    New users are inserted; a stored row is replaced only by a newer version
    (same ordering as ``current_profile``), so older or repeated rows change
    nothing and batches can arrive in any order.  Each merge commits a new
    immutable version; a stopped merge leaves the previous version current.
    """
    table = VersionedTable(spark, target, SCHEMAS["user_profile"])
    table.merge(incoming.select(*P.PROFILE_COLUMNS),
                lambda base, new: P.current_profile(base.unionByName(new)))
    return table.current()


def profile_upsert(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge the raw profile rows into a user-keyed profile table and return the table."""
    return upsert_profiles(spark, read_table(spark, tables_dir, "user_profile"),
                           target or fresh_dir(spark, "profile_table"))


def profile_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's current profile with sex, education, age and phone in canonical form."""
    return P.clean_profile(read_table(spark, tables_dir, "user_profile"))


def profile_validation_quarantine(spark: SparkSession, tables_dir: str, clean_target: str | None = None,
                                  quarantine_target: str | None = None) -> DataFrame:
    """Check every profile row; valid rows go to a clean table, failing rows with their
    ascending reasons to a quarantine table.  Returns the failing rows."""
    checked = P.profile_problems(read_table(spark, tables_dir, "user_profile"))
    valid = checked.where(F.size("reasons") == 0).drop("reasons")
    failing = checked.where(F.size("reasons") > 0)
    valid.write.mode("overwrite").parquet(clean_target or fresh_dir(spark, "profile_valid"))
    quarantine = quarantine_target or fresh_dir(spark, "profile_quarantine")
    failing.write.mode("overwrite").parquet(quarantine)
    return spark.read.parquet(quarantine).select("user_id", "updated_at", "reasons")
