"""Text, date and amount normalisation as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One white-space character: Unicode white space plus the four ASCII
# separator controls that Python's str.strip() and str.split() also treat
# as white space.  Spark's trim() removes only the ASCII space.
WS = r"[\s\x1c-\x1f]"
_EDGE_WS = r"(?U)^" + WS + r"+|" + WS + r"+$"

# English month abbreviations as listing pages print them, January first.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

_MONTH_ALT = "|".join(MONTH_ABBREVIATIONS)
# Optional white space, a title-case month, white space, a four-digit year.
_MONTH_YEAR = r"(?U)^" + WS + r"*(" + _MONTH_ALT + r")" + WS + r"+([0-9]{4})" + WS + r"*$"
# Exactly two white-space separated tokens, whatever they are.
_TWO_TOKENS = r"(?U)^" + WS + r"*(\S+)" + WS + r"+(\S+)" + WS + r"*$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Strip leading and trailing white space (Unicode aware); null stays null."""
    return F.regexp_replace(col_of(c), _EDGE_WS, "")


def strip_text(c) -> Column:
    """Null becomes ''; otherwise surrounding white space is removed."""
    return trim_ws(F.coalesce(col_of(c), F.lit("")))


def collapse_ws(c) -> Column:
    """Trim, then turn each inner run of white space into one space."""
    return F.regexp_replace(trim_ws(c), r"(?U)" + WS + r"+", " ")


def norm_name(c) -> Column:
    """Company name compared loosely: trimmed, single spaces, lower case."""
    return F.lower(collapse_ws(c))


def month_number(token) -> Column:
    """1 to 12 for a title-case month abbreviation, else null."""
    months = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    pos = F.array_position(months, col_of(token))
    return F.when(pos > 0, pos.cast("int"))


def month_year_to_date(c) -> Column:
    """'Dec 2020' (surrounding white space allowed) -> 2020-12-01, else null.

    The month must be a title-case English abbreviation and the year four
    digits; this is the rule listing pages are validated with.
    """
    s = col_of(c)
    month = F.regexp_extract(s, _MONTH_YEAR, 1)
    year = F.regexp_extract(s, _MONTH_YEAR, 2)
    return F.when(s.rlike(_MONTH_YEAR),
                  F.make_date(year.cast("int"), month_number(month), F.lit(1)))


def is_blank_or_null(c) -> Column:
    s = col_of(c)
    return s.isNull() | (trim_ws(s) == "")


def month_year_to_iso(c, on_error: str = "raise") -> Column:
    """'Dec 2020' -> '2020-12'; null or '' -> null.

    The text must split on white space into exactly two tokens, a title-case
    month abbreviation and a year, which is copied as written.  Anything else
    raises (``on_error='raise'``) or gives null (``on_error='null'``).
    """
    s = col_of(c)
    month = month_number(F.regexp_extract(s, _TWO_TOKENS, 1))
    year = F.regexp_extract(s, _TWO_TOKENS, 2)
    ok = s.rlike(_TWO_TOKENS) & month.isNotNull()
    value = F.concat(year, F.lit("-"), F.lpad(month.cast("string"), 2, "0"))
    bad = (F.raise_error(F.concat(F.lit("bad month-year text: "), s)).cast("string")
           if on_error == "raise" else F.lit(None).cast("string"))
    return (F.when(s.isNull() | (s == ""), F.lit(None).cast("string"))
            .when(ok, value)
            .otherwise(bad))


def split_tags(c) -> Column:
    """Split on commas, keeping pieces untrimmed and empty pieces."""
    return F.split(col_of(c), ",", -1)


def clean_tags(c) -> Column:
    """Tags trimmed of white space, empty ones dropped, order kept."""
    return F.filter(F.transform(col_of(c), lambda x: trim_ws(x)), lambda x: x != "")


def partial_date(c) -> Column:
    """'yyyy', 'yyyy-MM' or 'yyyy-MM-dd' -> date (missing parts are 1), else null."""
    s = col_of(c)
    padded = (F.when(F.length(s) == 4, F.concat(s, F.lit("-01-01")))
              .when(F.length(s) == 7, F.concat(s, F.lit("-01")))
              .otherwise(s))
    return F.when(s.rlike(r"^[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?$"),
                  F.try_to_date(padded, "yyyy-MM-dd"))


def year_month_to_date(c) -> Column:
    """'yyyy-MM' -> first day of that month, else null."""
    s = col_of(c)
    return F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}$"),
                  F.try_to_date(F.concat(s, F.lit("-01")), "yyyy-MM-dd"))


def is_year_month(c) -> Column:
    """True when the text is 'yyyy-MM' with a month from 01 to 12."""
    return col_of(c).rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])$")


def year_month_index(c) -> Column:
    """year*12 + month of a 'yyyy-MM' text, null when it is not one."""
    s = col_of(c)
    return F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}"),
                  F.substring(s, 1, 4).cast("int") * 12 + F.substring(s, 6, 2).cast("int"))


def year_start(c) -> Column:
    """A four-digit year (after trimming) -> 1 January of it, else null."""
    s = trim_ws(c)
    return F.when(s.rlike(r"^[0-9]{4}$"), F.make_date(s.cast("int"), F.lit(1), F.lit(1)))


# A plain decimal number: optional sign, digits with an optional point, and
# an optional exponent.  Thousands commas are removed before matching.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def amount(c, precision: int = 18) -> Column:
    """Number text (commas ignored) -> whole units, rounding half up.

    Null when the text is not a number or the rounded value needs more than
    ``precision`` digits.
    """
    s = F.regexp_replace(col_of(c), ",", "")
    rounded = F.round(s.try_cast("decimal(38,18)"), 0)
    return F.when(s.rlike(_NUMBER), rounded.try_cast(f"decimal({precision},0)"))


def investor_list(c) -> Column:
    """Investors of one round: comma pieces trimmed, empties dropped, each once."""
    pieces = F.transform(F.split(col_of(c), ",", -1), lambda x: trim_ws(x))
    return F.array_distinct(F.filter(pieces, lambda x: x != ""))
