"""Point-in-time filters over versioned tables.

Versioned code lists carry a validity interval (``valid_from``/``valid_to``,
timestamps or dates) and a removal flag.  The publication rules differ at the
boundaries, so there is one predicate builder with the options spelled out:

* ``require_start``: a NULL start drops the row (strict rule) or is treated as
  "since ever" (open-start rule used by the tariff book).
* ``end_inclusive``: a version ending on the run date is still in force, or
  (notes of the tariff book) is already gone.

Bounds are compared as dates, so the time of day is ignored.  All filters are
plain column predicates: Catalyst pushes them into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_force(as_of: dt.date, start: str | Column = "valid_from",
             end: str | Column = "valid_to", *, require_start: bool = True,
             end_inclusive: bool = True) -> Column:
    """Predicate: the version is in force on ``as_of``."""
    d = F.lit(as_of)
    s = F.to_date(_col(start))
    e = F.to_date(_col(end))
    start_ok = (s <= d) if require_start else (s.isNull() | (s <= d))
    end_ok = e.isNull() | ((e >= d) if end_inclusive else (e > d))
    return start_ok & end_ok


def not_removed(flag: str | Column = "flg_rem") -> Column:
    """Keeps rows whose removal flag is exactly false (NULL drops)."""
    return _col(flag) == F.lit(False)


def valid_strict(df: DataFrame, as_of: dt.date, start: str = "valid_from",
                 end: str = "valid_to") -> DataFrame:
    """Rows in force on ``as_of``; both ends inclusive; NULL start dropped."""
    return df.filter(in_force(as_of, start, end))


def valid_open_start(df: DataFrame, as_of: dt.date, start: str = "valid_from",
                     end: str = "valid_to") -> DataFrame:
    """As :func:`valid_strict`, but a NULL start is kept."""
    return df.filter(in_force(as_of, start, end, require_start=False))


def valid_end_exclusive(df: DataFrame, as_of: dt.date, start: str = "valid_from",
                        end: str = "valid_to") -> DataFrame:
    """NULL start kept; a version ending on ``as_of`` is dropped."""
    return df.filter(in_force(as_of, start, end, require_start=False,
                              end_inclusive=False))


def valid_open_ended(df: DataFrame, end: str = "valid_to") -> DataFrame:
    """Only versions without an end date; the start is ignored."""
    return df.filter(F.col(end).isNull())


def drop_soft_deleted(df: DataFrame, flag: str = "flg_rem") -> DataFrame:
    return df.filter(not_removed(flag))
