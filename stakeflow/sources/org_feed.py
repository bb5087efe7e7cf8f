"""Reading the organisation feed: one JSON object per line.

Each line is parsed once into Spark's VARIANT type.  The variant keeps the
JSON type of every value, which lets one pass decide, per field, whether a
value is a string, a number, JSON null or absent, and so reproduce a
permissive typed read exactly while also explaining what a strict read would
reject.  All of it is JVM-side column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakeflow.sources.json_values import JsonField, is_object, parsed_value, typed

# Profile fields in declared order with their types.
PROFILE_FIELDS = (
    ("company_name", "string"),
    ("city", "string"),
    ("country_code", "string"),
    ("employee_count", "string"),
    ("founded_on", "date"),
    ("funding_rounds", "string"),
    ("funding_total_usd", "decimal(10,0)"),
    ("homepage_url", "string"),
    ("last_funding_on", "date"),
    ("short_description", "string"),
    ("description", "string"),
)
PROFILE_COLUMNS = tuple(name for name, _ in PROFILE_FIELDS)


def _with_parse(org_feed: DataFrame) -> DataFrame:
    return (org_feed
            .withColumn("_v", parsed_value(F.col("line")))
            .withColumn("_obj", is_object(F.col("_v"), F.col("line"))))


def _given(org_feed: DataFrame, *names: str) -> list[Column]:
    """Those of the named columns that the lines come with; lines of a file have no id."""
    return [F.col(name) for name in names if name in org_feed.columns]


def load_org_profiles(org_feed: DataFrame) -> DataFrame:
    """One typed profile row per feed line, permissive.

    Missing keys and JSON null give null; a line that is not one complete
    JSON object gives null in every field; a value that does not convert
    gives null in that field only.  Dates accept 'yyyy', 'yyyy-MM' and
    'yyyy-MM-dd'; the funding total accepts a number or number text with
    thousands commas, rounded half up to whole dollars, and is null beyond
    ten digits.
    """
    parsed = _with_parse(org_feed)
    v = F.col("_v")
    cols = _given(org_feed, "line_id")
    for name, dtype in PROFILE_FIELDS:
        value = typed(JsonField(v, name), dtype)
        cols.append(F.when(F.col("_obj"), value).cast(dtype).alias(name))
    return parsed.select(*cols)


def malformed_org_lines(org_feed: DataFrame) -> DataFrame:
    """Lines set aside because they are not one complete JSON object."""
    return (_with_parse(org_feed).where(~F.col("_obj"))
            .select(*_given(org_feed, "line_id", "source_file"), "line"))


def validate_org_feed(org_feed: DataFrame) -> DataFrame:
    """Lines a strict read would reject, with the first reason and field.

    Reasons, first that applies: 'malformed' (not one complete JSON object),
    'missing_name' (company_name absent, null or not a string), 'bad_value'
    (a value the permissive read turns into null although it is not JSON
    null).  ``field`` names the first bad field in declared order.
    """
    parsed = _with_parse(org_feed)
    v = F.col("_v")
    name = JsonField(v, "company_name")
    bad_fields = []
    for fname, dtype in PROFILE_FIELDS:
        if fname == "company_name" or dtype == "string":
            continue
        f = JsonField(v, fname)
        bad = f.present & typed(f, dtype).isNull()
        bad_fields.append(F.when(bad, F.lit(fname)))
    first_bad = F.coalesce(*bad_fields)
    reason = (F.when(~F.col("_obj"), F.lit("malformed"))
              .when(~name.is_string, F.lit("missing_name"))
              .when(first_bad.isNotNull(), F.lit("bad_value")))
    return (parsed
            .select("line_id", "source_file",
                    reason.alias("reason"),
                    F.when(F.col("_obj") & name.is_string, first_bad).alias("field"))
            .where(F.col("reason").isNotNull()))


def infer_org_feed_schema(org_feed: DataFrame) -> DataFrame:
    """Infer each top-level field's JSON type across all object lines.

    A distributed aggregate: lines are exploded into (field, value) pairs
    and the value types are merged per field with ``schema_of_variant_agg``.
    One row per field: its merged type, lines holding it, lines where it is
    JSON null.  Malformed lines are left out.
    """
    parsed = _with_parse(org_feed).where(F.col("_obj"))
    fields = F.variant_get(F.col("_v"), "$", "map<string,variant>")
    pairs = parsed.select(F.explode(fields).alias("key", "value"))
    return (pairs.groupBy(F.col("key").alias("field"))
            .agg(F.expr("schema_of_variant_agg(value)").alias("inferred_type"),
                 F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.is_variant_null("value")).alias("null_lines")))
