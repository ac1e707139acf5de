"""Side outputs of the export jobs hold what they promise."""

import tempfile

from pyspark.sql import functions as F

from cohortscope.plans import people, staff
from cohortscope.sources.tables import read_table
from compare import spark_rows
from sessions import tables_dir


def test_name_search_exports_every_record_name(spark):
    out = tempfile.mkdtemp(prefix="names-") + "/out"
    people.json_name_search(spark, tables_dir("odd"), export_path=out)
    exported = spark.read.json(out)
    assert exported.count() == people.people_json_flatten(spark, tables_dir("odd")).count()


def test_contact_export_copies_all_and_exports_matches(spark):
    out = tempfile.mkdtemp(prefix="contacts-") + "/out"
    spark.sql("CREATE DATABASE IF NOT EXISTS export_test")
    matches = staff.contact_export(spark, tables_dir("odd"), table="export_test.contacts", export_path=out)
    raw = read_table(spark, tables_dir("odd"), "staff")
    assert spark_rows(spark.table("export_test.contacts")) == spark_rows(raw.select("user_name", "email", "mobile"))
    exported = spark.read.schema(matches.schema).json(out)
    assert spark_rows(exported) == spark_rows(matches)
    assert matches.where(~F.col("user_name").startswith("小")).count() == 0


def test_parquet_export_holds_every_name(spark):
    out = tempfile.mkdtemp(prefix="pq-") + "/out"
    staff.parquet_name_export(spark, tables_dir("odd"), export_path=out)
    raw = read_table(spark, tables_dir("odd"), "staff")
    assert spark_rows(spark.read.parquet(out)) == spark_rows(raw.select("user_name"))


def test_quarantines_split_the_input_exactly(spark):
    from cohortscope.plans import membership as M
    from cohortscope.plans import profiles as P
    d = tables_dir("odd")
    clean, bad = tempfile.mkdtemp(prefix="clean-"), tempfile.mkdtemp(prefix="bad-")
    M.daily_membership_load(spark, d, target=clean, quarantine=bad)
    raw = read_table(spark, d, "membership")
    rejected = spark.read.parquet(bad)
    assert rejected.count() == raw.where(F.col("group_id").isNull() | F.col("group_key").isNull()
                                         | ~F.col("dt").rlike("^[0-9]{8}$")
                                         | F.try_to_date("dt", "yyyyMMdd").isNull()).count()
    assert rejected.where(F.col("reason").isNull()).count() == 0

    valid, failing = tempfile.mkdtemp(prefix="valid-") + "/t", tempfile.mkdtemp(prefix="failing-") + "/t"
    P.profile_validation_quarantine(spark, d, clean_target=valid, quarantine_target=failing)
    assert spark.read.parquet(valid).count() + spark.read.parquet(failing).count() == \
        read_table(spark, d, "user_profile").count()

    good_path, bad_path = tempfile.mkdtemp(prefix="pg-") + "/t", tempfile.mkdtemp(prefix="pb-") + "/t"
    people.people_json_quarantine(spark, d, clean_target=good_path, quarantine_target=bad_path)
    assert spark.read.parquet(good_path).count() + spark.read.parquet(bad_path).count() == \
        read_table(spark, d, "people_raw").count()
    assert spark.read.parquet(good_path).where(F.col("id").isNull() | F.col("name").isNull()).count() == 0
