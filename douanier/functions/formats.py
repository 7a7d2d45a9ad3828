"""Published number, code and flag formats, as JVM column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A rate text that parses as a plain decimal number (no type suffix such as
# the ``5F`` that Java's parser would accept).
NUMERIC_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def format_money(x: Column) -> Column:
    """``1 234 567.50`` style money text, floor first.

    The integer part is ``floor(x)`` grouped by thousands with single spaces;
    the decimals are ``x - floor(x)`` rounded to two places, printed as
    ``d.dd`` without its first character.  So -1234.25 gives ``-1 235.75``
    and 9.999 gives ``9.00``.  NULL gives NULL.
    """
    whole = F.floor(x)
    grouped = F.translate(F.format_number(whole, 0), ",", " ")
    frac = F.round(x - whole, 2).cast("decimal(3,2)").cast("string")
    return F.concat(grouped, F.substring(frac, 2, 3))


def safe_number(text: Column) -> Column:
    """The text as a double when it is a plain number, else NULL."""
    t = F.nullif(text, F.lit(""))
    return F.when(t.rlike(NUMERIC_TEXT), t.try_cast("double"))


def plain_decimal_text(x: Column, scale: int = 2) -> Column:
    """Shortest decimal text of a number rounded to ``scale`` places:
    5.0 gives ``5``, 2.50 gives ``2.5``, 12000000 gives ``12000000``."""
    txt = F.round(x, scale).cast(f"decimal(38,{scale})").cast("string")
    return F.regexp_replace(txt, r"\.?0+$", "")


def format_rate(rate_text: Column, kind: Column, unit: Column) -> Column:
    """Duty label: ``EX`` for a zero rate, else the rate rounded to two
    places followed by ``%`` (ad valorem) or ``F/`` and the unit (specific).
    Empty or unparsable text gives NULL, as does a specific rate without a
    unit."""
    r = safe_number(rate_text)
    suffix = F.when(kind == F.lit("ad valorem"), F.lit("%")) \
        .otherwise(F.concat(F.lit("F/"), unit))
    return F.when(r == 0, F.lit("EX")).otherwise(F.concat(plain_decimal_text(r), suffix))


def flag_label(c: Column, yes: str, no: str) -> Column:
    """Boolean to a yes/no label; NULL takes the "no" label."""
    return F.when(c, F.lit(yes)).otherwise(F.lit(no))


def code_levels(code: Column) -> dict[str, Column]:
    """Chapter, heading, subheading and national levels of a commodity code
    with its display forms; short codes give short strings, never NULL."""
    return {
        "chapter": F.substring(code, 1, 2),
        "heading": F.substring(code, 1, 4),
        "subheading": F.substring(code, 1, 6),
        "national": F.substring(code, 1, 8),
        "position": F.concat(F.substring(code, 1, 4), F.lit("."), F.substring(code, 5, 2)),
        "statistical": F.concat(F.substring(code, 1, 4), F.lit("."), F.substring(code, 5, 2),
                                F.lit("."), F.substring(code, 7, 2)),
    }


def year_text(d: Column) -> Column:
    return F.date_format(d, "yyyy")


def month_text(d: Column) -> Column:
    return F.date_format(d, "MM")


def year_month_text(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM")


def year_from_text(c: Column) -> Column:
    """Year of a ``YYYY`` text, NULL when it is not a date year."""
    return F.year(F.try_to_date(F.concat(c, F.lit("-01-01")), "yyyy-MM-dd"))
