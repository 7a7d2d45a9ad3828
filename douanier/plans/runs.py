"""Publication of a run's tables, and the scheduled daily refresh.

A refresh builds every publication table for one as-of date and replaces
it, records each table's outcome as run artifacts (the same JSON layout the
archive reader understands), and queues the publication of the tables that
succeeded.  Each result is judged alone: a failed table does not stop the
decisions on the others.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import os
import uuid
from collections import ChainMap
from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from douanier.plans.extracts import EXTRACT_TABLES, change_window_keys
from douanier.plans.publication import publication_jobs
from douanier.session import run_date, shared_dir
from douanier.sources.run_artifacts import MANIFEST_FILE, RESULTS_FILE, read_run_artifacts
from douanier.sources.sinks import publication_dir, switch_tables, write_text, write_version
from douanier.sources.tables import Tables

log = logging.getLogger(__name__)

# Tables that a refresh builds at the same time.
PARALLEL_TABLES = 4

PUBLISH_PATH_PREFIX = "/api/automation/v1.0/datasets/"
PUBLISH_PATH_SUFFIX = "/publish/"


def publish_queue(artifacts: DataFrame) -> DataFrame:
    """Per model result: skip on a status other than ``success``, skip when
    the dataset parameter is missing or empty, else publish at its path."""
    status_ok = F.coalesce(F.col("status") == F.lit("success"), F.lit(False))
    param_missing = F.col("api_trigger_param").isNull() | (F.col("api_trigger_param") == "")
    decision = F.when(~status_ok, F.lit("skip_status")) \
        .when(param_missing, F.lit("skip_no_param")).otherwise(F.lit("publish"))
    path = F.when(decision == "publish",
                  F.concat(F.lit(PUBLISH_PATH_PREFIX), F.col("api_trigger_param"),
                           F.lit(PUBLISH_PATH_SUFFIX)))
    return artifacts.select("run_id", "unique_id", decision.alias("decision"), path.alias("path"))


def write_run_artifacts(spark: SparkSession, archive: str, run_id: str,
                        outcomes: list[tuple[str, str, str | None]], dataset_ids: Mapping[str, str]) -> str:
    """Record a run's outcomes ``(table, status, message)`` in the archive.

    These are two small documents (one entry per table of the run), written
    through the cluster file system.
    """
    folder = os.path.join(archive, run_id)
    results = {"results": [{"unique_id": t, "status": s, "message": m} for t, s, m in outcomes]}
    nodes = {t: {"config": {"meta": ({"api_trigger_param": dataset_ids[t]}
                                     if t in dataset_ids else {})}} for t, _, _ in outcomes}
    write_text(spark, os.path.join(folder, RESULTS_FILE), json.dumps(results))
    write_text(spark, os.path.join(folder, MANIFEST_FILE), json.dumps({"nodes": nodes}))
    return folder


def daily_refresh_run(tables: Mapping[str, DataFrame], as_of: dt.date,
                      builds: Mapping[str, Callable[[Mapping[str, DataFrame], dt.date], DataFrame]],
                      target: str, archive: str, dataset_ids: Mapping[str, str],
                      run_id: str | None = None, together: Collection[str] = tuple(EXTRACT_TABLES)) -> DataFrame:
    """Build and replace every publication table, then queue publications.

    ``builds`` maps each output table to its job; ``PARALLEL_TABLES`` of them
    run at a time.  A table whose build or write fails is recorded with status
    ``error`` and the reason, and keeps its previous content; the others are
    switched together.  The tables named by ``together``, the change extracts, refer
    to each other: if one of them fails, all keep their previous content, and the rest
    of them have status ``skipped``.  Returns one row per table: its row count (NULL on
    error), status, publication decision and path, and the reason of an error.
    """
    spark = tables["sad_general_segment"].sparkSession
    run_id = run_id or f"{as_of.isoformat()}-{uuid.uuid4().hex[:8]}"
    # One persisted selection of header keys for all change extracts.
    keys_path = write_version(change_window_keys(tables["sad_general_segment"], as_of), target,
                              "_change_window_keys", run_id)
    tables = ChainMap({"change_window_keys": spark.read.parquet(keys_path)}, tables)

    def attempt(table: str) -> tuple[str, str | None, int | None, str | None]:
        try:
            path = write_version(builds[table](tables, as_of), target, table, run_id)
            return table, path, spark.read.parquet(path).count(), None
        except Exception as error:  # one failed table must not stop the others
            log.exception("table %s failed", table)
            return table, None, None, f"{type(error).__name__}: {error}"

    with ThreadPoolExecutor(PARALLEL_TABLES) as pool:
        done = list(pool.map(attempt, builds))
    broken = [table for table, path, _, _ in done if not path and table in together]
    outcomes, counts = [], []
    for table, path, rows, reason in done:
        status = "success" if path else "error"
        if path and broken and table in together:
            path, rows, status, reason = None, None, "skipped", f"not replaced without {', '.join(broken)}"
        outcomes.append((table, status, reason))
        counts.append((table, path, rows))
    switch_tables(spark, target, {table: path for table, path, _ in counts if path})
    write_run_artifacts(spark, archive, run_id, outcomes, dataset_ids)
    queue = publish_queue(read_run_artifacts(spark, archive).filter(F.col("run_id") == run_id))
    rows = spark.createDataFrame(
        [(table, status, n, reason) for (table, status, reason), (_, _, n) in zip(outcomes, counts)],
        "unique_id string, status string, rows bigint, reason string")
    return rows.join(queue, "unique_id", "left") \
        .select(F.col("unique_id").alias("table"), "rows", "status", "decision", "path", "reason")


def run_daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Build and replace all publication tables for the run date; each is published
    under a dataset id equal to its name."""
    jobs = publication_jobs()
    archive = shared_dir(spark, "run-archives", uuid.uuid4().hex)
    return daily_refresh_run(Tables(spark, root), run_date(spark), jobs, publication_dir(spark), archive, {name: name for name in jobs})
