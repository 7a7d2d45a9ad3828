"""Small input tables built by the tests, with the real column schemas."""

from __future__ import annotations

import os

from table_folders import scale_dir


def table(spark, name: str, rows: list[dict]):
    """A DataFrame of ``rows`` with the schema of table ``name``; columns a
    row leaves out are NULL."""
    schema = spark.read.parquet(os.path.join(scale_dir("sf0.001"), f"{name}.parquet")).schema
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def tables(spark, **rows_by_table) -> dict:
    names = ["sad_general_segment", "sad_item", "sad_tax", "sad_global_taxes", "sad_supplementary_unit",
             "sad_chassis", "csh_cre", "csh_cre_mvt", "gty_cmp", "csh_gty_mvt", "untartab", "unnottab"]
    return {n: table(spark, n, rows_by_table.get(n, [])) for n in names}
