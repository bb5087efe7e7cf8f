"""Typed values from JSON objects given as text, one object per row.

Each text is parsed once into Spark's VARIANT type, which keeps the JSON type of every value.  A
permissive read turns what does not convert into null, a strict one fails on it.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakeflow.functions.text import amount, partial_date

_NUMBER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"


def parsed_value(line: Column) -> Column:
    """The line's value; null unless the line holds exactly one complete JSON value."""
    values = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))
    return F.when(F.variant_get(values, "$[1]", "variant").isNull(), F.variant_get(values, "$[0]", "variant"))


def is_object(v: Column, line: Column) -> Column:
    # A complete object line also ends with its closing brace.
    return (v.isNotNull() & F.schema_of_variant(v).startswith("OBJECT")
            & F.rtrim(line).endswith("}"))


class JsonField:
    """Type facts about one JSON field of a parsed line."""

    def __init__(self, v: Column, name: str):
        self.value = F.variant_get(v, f"$.{name}", "variant")
        self.kind = F.schema_of_variant(self.value)

    @property
    def present(self) -> Column:
        """Present and not JSON null."""
        return F.coalesce(self.value.isNotNull() & ~F.is_variant_null(self.value), F.lit(False))

    @property
    def is_string(self) -> Column:
        return F.coalesce(self.kind == "STRING", F.lit(False))

    @property
    def is_number(self) -> Column:
        return F.coalesce(self.kind.rlike(_NUMBER_TYPES), F.lit(False))

    @property
    def string(self) -> Column:
        return F.try_variant_get(self.value, "$", "string")

    @property
    def json_text(self) -> Column:
        return F.to_json(self.value)


def typed(field: JsonField, dtype: str) -> Column:
    """The field as string, date, decimal without fraction or list of strings; null if it does not convert."""
    if dtype == "string":
        return (F.when(field.is_string, field.string)
                .when(field.present, field.json_text))
    if dtype == "date":
        return F.when(field.is_string, partial_date(field.string))
    if dtype.startswith("decimal"):
        text = F.when(field.is_string, field.string).when(field.is_number, field.json_text)
        return amount(text, int(re.search(r"[0-9]+", dtype)[0]))
    if dtype == "array<string>":
        return F.when(field.kind.startswith("ARRAY"), F.try_variant_get(field.value, "$", dtype))
    raise ValueError(dtype)


def read_strictly(objects: DataFrame, fields: Sequence[tuple[str, str]], text_col: str = "line") -> DataFrame:
    """``objects`` with typed ``fields`` in place of their text; anything unreadable fails the query.

    A text must be one complete JSON object, and every value present must convert.  A missing
    field or JSON null gives null, and other fields are ignored.  The check is a filter, so it also
    runs if the query uses only some of the columns.
    """
    value = F.col("_value")
    read = {name: JsonField(value, name) for name, _ in fields}
    others = [F.col(c) for c in objects.columns if c != text_col]
    problem = F.when(~is_object(value, F.col("_text")), F.lit("not one complete JSON object"))
    for name, dtype in fields:
        if dtype != "string":       # every value has a text
            problem = problem.when(read[name].present & F.col(name).isNull(), F.lit(f"{name} does not convert"))
    text = F.coalesce(F.left("_text", F.lit(200)), F.lit("null"))
    failed = F.raise_error(F.concat("_problem", F.lit(": "), text)).cast("boolean")

    parsed = objects.select(*others, F.col(text_col).alias("_text"), parsed_value(F.col(text_col)).alias("_value"))
    values = parsed.select("*", *(typed(read[name], dtype).cast(dtype).alias(name) for name, dtype in fields))
    # Conditions move below a projection, where they repeat its work, but not below an explode.  So each text is
    # parsed and each value converted only once.
    return (values.select("*", F.explode(F.array(problem)).alias("_problem"))
            .where(F.when(F.col("_problem").isNotNull(), failed).otherwise(True))
            .select(*(name for name, _ in fields), *others))
