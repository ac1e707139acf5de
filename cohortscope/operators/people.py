"""People records received as raw JSON lines: parsing, validation and flattening.

Each line is parsed once into Spark's VARIANT type (``try_parse_json``), so
malformed lines become NULL instead of failing the job, and fields are read
with typed ``try_variant_get`` calls, all inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# White space that may surround a JSON text.
JSON_SPACE = " \t\r\n"
INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def parse(raw: DataFrame, value_col: str = "value") -> DataFrame:
    """Add parsed fields to raw lines.

    ``is_record``: the trimmed line is exactly one JSON object.
    ``id``: an integer id, or a string of decimal digits read as one; else NULL.
    ``id_present``: the id field exists and is not JSON null.
    ``name``: the name field as text (NULL if absent or null); ``name_is_text``
    tells whether it was a JSON string.  ``city``/``state``: nested address fields.
    """
    trimmed = F.expr(f"trim(BOTH '{JSON_SPACE}' FROM {value_col})")
    # The parser ignores what follows the first value.  A line is one object only if it parses
    # both as the single element of an array and as the value of a field.
    df = (raw.withColumn("_trimmed", trimmed)
          .withColumn("_list", F.expr("try_parse_json(concat('[', _trimmed, ']'))"))
          .withColumn("_field", F.expr("try_parse_json(concat('{\"r\":', _trimmed, '}'))"))
          .withColumn("_v", F.expr("try_variant_get(_list, '$[0]', 'variant')")))
    is_record = F.coalesce(F.col("_field").isNotNull() & F.expr("try_variant_get(_list, '$[1]', 'variant')").isNull()
                           & F.expr("schema_of_variant(_v)").startswith("OBJECT"), F.lit(False))
    id_type = F.expr("schema_of_variant(variant_get(_v, '$.id'))")
    id_text = F.expr("try_variant_get(_v, '$.id', 'string')")
    id_value = (F.when(id_type.isin(INTEGER_TYPES), F.expr("try_variant_get(_v, '$.id', 'bigint')"))
                 .when((id_type == "STRING") & id_text.rlike(r"^[0-9]+\z"), F.expr("try_cast(try_variant_get(_v, '$.id', 'string') AS BIGINT)")))
    name_type = F.expr("schema_of_variant(variant_get(_v, '$.name'))")
    return df.select(
        "*",
        is_record.alias("is_record"),
        F.when(is_record, id_value).alias("id"),
        (is_record & id_type.isNotNull() & (id_type != "VOID")).alias("id_present"),
        F.when(is_record, F.expr("try_variant_get(_v, '$.name', 'string')")).alias("name"),
        (is_record & (name_type == "STRING")).alias("name_is_text"),
        F.when(is_record, F.expr("try_variant_get(_v, '$.address.city', 'string')")).alias("city"),
        F.when(is_record, F.expr("try_variant_get(_v, '$.address.state', 'string')")).alias("state"),
    )


def flatten(raw: DataFrame) -> DataFrame:
    """One flat row per record: id, name, city, state."""
    return parse(raw).where("is_record").select("id", "name", "city", "state")


def rejection_reason(parsed: DataFrame):
    return (F.when(F.col("_trimmed") == "", F.lit("empty"))
             .when(~F.col("is_record"), F.lit("malformed"))
             .when(~F.col("id_present"), F.lit("id_missing"))
             .when(F.col("id").isNull(), F.lit("id_invalid"))
             .when(F.col("name").isNull(), F.lit("name_missing")))


def validate(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing records flattened, failing lines with the first failed check as reason)."""
    parsed = parse(raw)
    parsed = parsed.withColumn("reason", rejection_reason(parsed))
    good = parsed.where(F.col("reason").isNull()).select("id", "name", "city", "state")
    bad = parsed.where(F.col("reason").isNotNull()).select(F.col("value").alias("line"), "reason")
    return good, bad


def people_by_city(raw: DataFrame) -> DataFrame:
    """Distinct people ids per (state, city); records without a usable id are ignored."""
    recs = parse(raw).where(F.col("is_record") & F.col("id").isNotNull())
    return recs.groupBy("state", "city").agg(F.count_distinct("id").alias("people"))


def names_with_prefix(raw: DataFrame, prefix: str, label: str) -> DataFrame:
    """``label + name`` for every record whose text name starts with ``prefix`` (exact)."""
    recs = parse(raw).where(F.col("name_is_text") & F.col("name").startswith(prefix))
    return recs.select(F.concat(F.lit(label), F.col("name")).alias("text"))


def record_type(raw: DataFrame) -> str | None:
    """The merged type of all records as text."""
    return parse(raw).where("is_record").agg(F.expr("schema_of_variant_agg(_v)")).first()[0]


def field_report(raw: DataFrame) -> DataFrame:
    """The inferred schema of the records, one row per field path.

    Top-level fields and the fields of nested objects are listed with the
    merged type of their values (``schema_of_variant_agg``), the number of
    records carrying the field and how many of those hold JSON null.
    """
    spark = raw.sparkSession
    recs = parse(raw).where("is_record").select("_v")
    top = spark.sql("SELECT e.key AS key, e.value AS value FROM {recs} r, LATERAL variant_explode(r._v) e",
                    recs=recs)
    nested = spark.sql(
        "SELECT concat(t.key, '.', e.key) AS key, e.value AS value "
        "FROM {top} t, LATERAL variant_explode(t.value) e "
        "WHERE schema_of_variant(t.value) LIKE 'OBJECT%'", top=top)
    fields = top.unionByName(nested)
    return fields.groupBy(F.col("key").alias("field")).agg(
        F.expr("schema_of_variant_agg(value)").alias("type"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.expr("is_variant_null(value)")).alias("nulls"),
    )
