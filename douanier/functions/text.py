"""Text cleaning expressions for published free text.

Everything except NFKC runs as built-in JVM expressions inside whole-stage
code generation.  Unicode NFKC has no built-in Spark function, so it is the
one vectorised (Arrow batch) pandas UDF of the package.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# C0 controls, DEL and C1 controls (U+0000-001F, U+007F-009F).
CONTROL_CHARS = r"[\x{0000}-\x{001F}\x{007F}-\x{009F}]"

# Typographic quotes that are published as a plain double quote: left and
# right double quotes, left and right guillemets, left and right single
# quotes, single and double low-9 quotes.
TYPOGRAPHIC_QUOTES = "“”«»‘’‚„"

# Characters kept in the published vessel name; every other character becomes
# one space: U+0030-U+005C (digits, upper-case letters and :;<=>?@[\), the
# lower-case letter x, and these French accented letters in both cases.
VESSEL_NAME_ACCENTS = "éàâäèêëïîôöùüç"
VESSEL_NAME_KEPT = (r"\x{0030}-\x{005C}x" + VESSEL_NAME_ACCENTS
                    + VESSEL_NAME_ACCENTS.upper())


def blank_controls(c: Column) -> Column:
    """Each control character becomes one space; no trimming."""
    return F.regexp_replace(c, CONTROL_CHARS, " ")


def straighten_quotes(c: Column) -> Column:
    """Typographic quotes and guillemets become ``"``."""
    return F.translate(c, TYPOGRAPHIC_QUOTES, '"' * len(TYPOGRAPHIC_QUOTES))


def _nfkc(text: str | None) -> str | None:
    return None if text is None else unicodedata.normalize("NFKC", text)


@pandas_udf(StringType())
def normalize_nfkc(s: pd.Series) -> pd.Series:
    """Unicode NFKC compatibility composition, NULL in NULL out."""
    return s.map(_nfkc, na_action="ignore")


def clean_text(c: Column) -> Column:
    """Controls to spaces, quotes straightened, then NFKC, in that order."""
    return normalize_nfkc(straighten_quotes(blank_controls(c)))


def whitelist_chars(c: Column, kept_class: str = VESSEL_NAME_KEPT) -> Column:
    """Each character outside the kept set (a regex class body) becomes one
    space; NULL stays NULL and nothing is trimmed."""
    return F.regexp_replace(c, f"[^{kept_class}]", " ")


def digits_only(c: Column) -> Column:
    return F.regexp_replace(c, r"\D", "")


def remove_literals(c: Column, literals: list[str]) -> Column:
    """Removes each literal substring, case-sensitive, in order."""
    for lit in literals:
        c = F.replace(c, F.lit(lit), F.lit(""))
    return c
