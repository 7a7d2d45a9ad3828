"""Replacing publication tables.

A publication table is fully rebuilt on every run.  Each run writes a fresh
version folder that no reader follows yet.  One small file then names the new
folder of every table the run replaces; it is written under a temporary name
and renamed, so it appears whole or not at all, and older files stay.  Readers
follow the newest file that names their table: they see the old or the new
table, never a mix, and tables switched together change together.  A run that
stops before the rename leaves the old tables in place.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from douanier.session import shared_dir

SWITCHES = "_switches"

# Session settings naming the publication and quarantine folders.
PUBLISH_DIR_CONF = "douanier.publishDir"
QUARANTINE_DIR_CONF = "douanier.quarantineDir"


def _safe(name: str) -> str:
    return re.sub(r"[^A-Za-z0-9_.=-]", "_", name)


def _file_system(spark: SparkSession, path: str):
    """Hadoop path and file system of ``path``."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text through the cluster's file system."""
    p, fs = _file_system(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def _read_text(spark: SparkSession, path: str) -> str:
    p, fs = _file_system(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def _switch_names(spark: SparkSession, target: str) -> list[str]:
    """Names of the finished switches under ``target``, newest first."""
    p, fs = _file_system(spark, os.path.join(target, SWITCHES))
    if not fs.exists(p):
        return []
    names = [f.getPath().getName() for f in fs.listStatus(p)]
    return sorted((n for n in names if n.endswith(".json")), reverse=True)


def write_version(df: DataFrame, target: str, name: str, version: str) -> str:
    """Write ``df`` to a fresh folder of table ``name`` and return the folder.

    ``version`` (for instance the as-of date) starts the folder's name.
    Readers do not see the folder before ``switch_tables`` names it.
    """
    path = os.path.join(target, name, "versions", f"{_safe(version)}-{uuid.uuid4().hex[:12]}")
    df.write.parquet(path)
    return path


def switch_tables(spark: SparkSession, target: str, paths: Mapping[str, str]) -> None:
    """Make readers of all the named tables follow the given folders at once."""
    newest = next(iter(_switch_names(spark, target)), "0-")
    name = f"{int(newest.split('-')[0]) + 1:012d}-{uuid.uuid4().hex[:12]}"
    hidden = os.path.join(target, SWITCHES, f"{name}.unfinished")
    write_text(spark, hidden, json.dumps(dict(paths)))
    source, fs = _file_system(spark, hidden)
    finished, _ = _file_system(spark, os.path.join(target, SWITCHES, f"{name}.json"))
    if not fs.rename(source, finished):
        raise OSError(f"could not rename {source} to {finished}")


def replace_table(df: DataFrame, target: str, name: str, version: str) -> str:
    """Write ``df`` as the new content of table ``name`` under ``target`` and
    return the folder that now holds the table."""
    path = write_version(df, target, name, version)
    switch_tables(df.sparkSession, target, {name: path})
    return path


def published_path(spark: SparkSession, target: str, name: str) -> str | None:
    """Folder that holds table ``name`` now; None if it was never published."""
    for switch in _switch_names(spark, target):
        paths = json.loads(_read_text(spark, os.path.join(target, SWITCHES, switch)))
        if name in paths:
            return paths[name]
    return None


def read_published(spark: SparkSession, target: str, name: str) -> DataFrame:
    """Read the current version of a publication table."""
    path = published_path(spark, target, name)
    if path is None:
        raise LookupError(f"table {name} is not published under {target}")
    return spark.read.parquet(path)


def publication_dir(spark: SparkSession) -> str:
    """Folder of the publication dataset: ``douanier.publishDir`` when set,
    else a folder under the shared checkpoint directory."""
    return spark.conf.get(PUBLISH_DIR_CONF, None) or shared_dir(spark, "publication")


def quarantine_dir(spark: SparkSession) -> str:
    """Folder of quarantine tables: ``douanier.quarantineDir`` when set,
    else a folder under the shared checkpoint directory."""
    return spark.conf.get(QUARANTINE_DIR_CONF, None) or shared_dir(spark, "quarantine")


def run_version(as_of: dt.date) -> str:
    """A fresh version name for one run of ``as_of``: the date, so versions
    sort by run date, and a unique suffix, so a rerun never writes into the
    folder readers currently follow."""
    return f"{as_of.isoformat()}-{uuid.uuid4().hex[:12]}"


def publish(df: DataFrame, name: str, as_of: dt.date, target: str | None = None) -> DataFrame:
    """Replace publication table ``name`` with ``df`` for the run of
    ``as_of`` and return the table as published.

    The job runs once, inside the write; the returned DataFrame reads the
    written rows back, so looking at the result does not run the job again.
    """
    spark = df.sparkSession
    path = replace_table(df, target or publication_dir(spark), name, run_version(as_of))
    return spark.read.parquet(path)
