"""Reshaping operators: slot unpivot, bounded pivot, ordered string groups,
and global numbering without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def unpivot_slots(df: DataFrame, ids: list[str], slots: list[str], rank: str = "rank",
                  value: str = "rate") -> DataFrame:
    """Slot columns become (rank 1..n, value) rows; NULL values are kept.

    One ``Expand`` over a single scan (no self-union per slot).
    """
    ranked = df.select(*ids, *[F.col(s).cast("string").alias(str(i + 1))
                               for i, s in enumerate(slots)])
    out = ranked.unpivot(ids, [str(i + 1) for i in range(len(slots))], rank, value)
    return out.withColumn(rank, F.col(rank).cast("bigint"))


def pivot_max(df: DataFrame, keys: list[str], name: str, value: str,
              names: dict[str, str]) -> DataFrame:
    """Rows (key, name, value) become one column per name, keeping the
    greatest value (string order) on collisions.  ``names`` maps the pivot
    values to output column names, in output order; giving the list keeps
    Spark from scanning the data for distinct names."""
    p = df.groupBy(*keys).pivot(name, list(names)).agg(F.max(value))
    return p.select(*keys, *[F.col(f"`{k}`").alias(v) for k, v in names.items()])


def concat_group(text: Column, order: list[Column], sep: str) -> Column:
    """Aggregate: the group's non-NULL texts joined by ``sep`` in the given
    order; NULL when there are none."""
    entries = F.collect_list(F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(order)],
                                      text.alias("_t")))
    nonnull = F.filter(F.array_sort(entries), lambda e: e["_t"].isNotNull())
    joined = F.array_join(F.transform(nonnull, lambda e: e["_t"]), sep)
    return F.when(F.size(nonnull) > 0, joined)


def global_row_number(df: DataFrame, group: str, order: list[Column],
                      name: str = "ordinal") -> DataFrame:
    """1-based position of every row in a global order whose first key is
    ``group`` (NULL first).

    A global ``row_number`` runs in one partition.  Instead rows are
    numbered within their group (a partitioned window) and shifted by the
    running total of the sizes of all earlier groups, computed on the
    one-row-per-group size table.  The offsets are joined back null-safely.
    """
    w = Window.partitionBy(group).orderBy(*order)
    local = df.withColumn("_local", F.row_number().over(w))
    sizes = df.groupBy(F.col(group).alias("_g")).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy(F.col("_g").asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(running), F.lit(0)))
    j = local.join(offsets, local[group].eqNullSafe(offsets["_g"]), "inner")
    return j.withColumn(name, (F.col("_off") + F.col("_local")).cast("bigint")) \
        .drop("_local", "_g", "_n", "_off")
