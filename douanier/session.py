"""Spark session settings and run-wide parameters."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

# Run date used when the session does not set ``douanier.asOf``: the day the
# published snapshot of the customs database was taken.
DEFAULT_RUN_DATE = dt.date(2024, 6, 30)

RUN_DATE_CONF = "douanier.asOf"

# Settings every job relies on: ANSI casts, UTC, AQE for partition coalescing
# and skew splitting (one customs office holds close to half of all headers).
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    # Streaming state (one row per account, office-day or month-code) kept
    # in RocksDB off the JVM heap, with changelog checkpoints so each
    # micro-batch uploads only its changes.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "douanier",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs expect.

    On a cluster, ``master`` stays ``None`` and the launcher decides; locally
    pass e.g. ``"local[8]"``.  The Spark UI is off: the jobs are batch runs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def run_date(spark: SparkSession, as_of: dt.date | str | None = None) -> dt.date:
    """Resolve the as-of date once per run.

    An explicit argument wins, then the session setting ``douanier.asOf``
    (ISO date), then :data:`DEFAULT_RUN_DATE`.
    """
    if as_of is None:
        as_of = spark.conf.get(RUN_DATE_CONF, None) or DEFAULT_RUN_DATE
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    if isinstance(as_of, dt.datetime):
        as_of = as_of.date()
    return as_of


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder on the cluster's shared storage for state and lineage cuts.

    Uses ``spark.checkpoint.dir`` when the session sets it (the folder every
    executor can reach), else a folder under the session's warehouse
    directory, which is shared storage on a cluster.  Never a machine-local
    temporary folder.  Also registers the folder as the checkpoint directory
    of the context when none is set, so ``DataFrame.checkpoint`` works.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_douanier_state"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(root, "lineage"))
    return os.path.join(root, *parts) if parts else root
