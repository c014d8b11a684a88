"""Column expressions that parse landed text lines.

Both formats are parsed with built-in expressions only, so parsing runs inside
whole-stage code generation and never leaves the JVM.

Rating lines look like ``user::movie::rating[::timestamp[::...]]``; edge lines like
``from,to,distance``. Each parser returns a struct column with the parsed fields, a
``valid`` flag and, for invalid lines, a short ``reason``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reasons recorded for quarantined lines.
REASON_BLANK = "blank line"
REASON_FEW_FIELDS = "too few fields"
REASON_BAD_RATING = "rating is not an integer"
REASON_BAD_WEIGHT = "weight is not an integer"
REASON_LOW_WEIGHT = "weight below 1"

# "$" would also match before a last line terminator.
_INTEGER = r"\A[+-]?[0-9]+\z"


def rating_line(line: Column) -> Column:
    """Parse one ``user::movie::rating`` line.

    Valid when the line has at least three ``::`` fields and field 3, trimmed of spaces,
    tabs and carriage returns, is an optional sign and digits within the int range.
    Fields 1 and 2 are kept exactly as written; fields 4 and later are ignored.
    """
    fields = F.split(line, "::", -1)
    raw = F.get(fields, 2)
    trimmed = F.regexp_replace(raw, r"^[ \t\r]+|[ \t\r]+\z", "")
    rating = F.when(trimmed.rlike(_INTEGER), trimmed.try_cast("int"))
    enough = F.size(fields) >= 3
    valid = enough & rating.isNotNull()
    reason = (
        F.when(F.trim(line) == "", F.lit(REASON_BLANK))
        .when(~enough, F.lit(REASON_FEW_FIELDS))
        .when(rating.isNull(), F.lit(REASON_BAD_RATING))
    )
    return F.struct(
        valid.alias("valid"),
        F.when(valid, F.get(fields, 0)).alias("user_id"),
        F.when(valid, F.get(fields, 1)).alias("movie_id"),
        F.when(valid, rating).alias("rating"),
        reason.alias("reason"),
    )


def edge_line(line: Column) -> Column:
    """Parse one ``from,to,distance`` line.

    One trailing carriage return and then all trailing commas are dropped before the
    split. Three fields make an edge whose weight, trimmed of spaces, must be an integer
    of at least 1. Two fields, or four and more, declare both vertices with a NULL
    weight. A blank line, a single field or a bad weight is invalid.
    """
    cleaned = F.regexp_replace(F.regexp_replace(line, r"\r\z", ""), r",+\z", "")
    fields = F.split(cleaned, ",", -1)
    n = F.size(fields)
    raw = F.regexp_replace(F.get(fields, 2), r"^ +| +\z", "")
    parsed = F.when(raw.rlike(_INTEGER), raw.try_cast("bigint"))
    is_edge = n == 3
    ok_weight = parsed.isNotNull() & (parsed >= 1)
    valid = (n >= 2) & (~is_edge | ok_weight)
    reason = (
        F.when(cleaned == "", F.lit(REASON_BLANK))
        .when(n < 2, F.lit(REASON_FEW_FIELDS))
        .when(is_edge & parsed.isNull(), F.lit(REASON_BAD_WEIGHT))
        .when(is_edge & (parsed < 1), F.lit(REASON_LOW_WEIGHT))
    )
    return F.struct(
        valid.alias("valid"),
        F.when(valid, F.get(fields, 0)).alias("src"),
        F.when(valid, F.get(fields, 1)).alias("dst"),
        F.when(valid & is_edge, parsed).alias("weight"),
        reason.alias("reason"),
    )
