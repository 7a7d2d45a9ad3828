"""Input tables of the customs database.

Every table is one Parquet dataset named ``<name>.parquet`` under a root
folder.  Reading is lazy: a job only scans the columns and row groups its plan
needs (Parquet column pruning and filter pushdown).
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


# Parquet datasets that hold the rows of several source tables; the column ``tab`` names
# a row's own table.
COMBINED = ("ref_tab", "sad_detail")

# Own columns of the tables that share a dataset and are published with all of them.
OWN_COLUMNS = {
    "sad_containers": ["instanceid", "key_ctn_rnk", "ctn_nbr", "ctn_typ", "ctn_wgt"],
    "sad_containers_line": ["instanceid", "key_ctn_rnk", "key_itm_nbr", "pck_nbr"],
    "sad_relief": ["instanceid", "key_itm_nbr", "rel_cod", "tax_cod", "rel_amt"],
    "sad_itm_blk": ["instanceid AS instance_id", "dec_ref_yer", "ide_cuo_cod", "dec_cod", "dec_ref_nbr", "key_itm_nbr",
                    "col_adm", "cri_cod", "cri_typ"],
}


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one named table of the source dataset."""
    return spark.read.parquet(table_path(root, name))


class Tables(Mapping):
    """Lazy mapping from table name to DataFrame over one root folder.

    Jobs take ``Mapping[str, DataFrame]``; this mapping reads a table the
    first time a job asks for it.  A table without a dataset of its own is
    looked up in the combined ones.  Extra DataFrames (for instance tables
    built upstream) can be supplied through ``overrides``.
    """

    def __init__(self, spark: SparkSession, root: str,
                 overrides: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._read(name)
        return self._frames[name]

    def _read(self, name: str) -> DataFrame:
        try:
            return scan_table(self.spark, self.root, name)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        if name not in COMBINED:
            for combined in COMBINED:
                if combined in self:
                    rows = self[combined].filter(F.col("tab") == name)
                    if not rows.isEmpty():
                        return rows.selectExpr(*OWN_COLUMNS.get(name, [c for c in rows.columns if c != "tab"]))
        raise KeyError(name)

    def __iter__(self) -> Iterator[str]:
        return iter(self._frames)

    def __len__(self) -> int:
        return len(self._frames)

    def with_tables(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.root, merged)
