"""Session settings the operators rely on, and the shared working folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job wants: runtime re-planning, skew splitting, and no
# time-zone shifts when text is parsed into timestamps. Joins are broadcast
# only by adaptive execution, which measures the real size of each side after
# its stage has run; the planner's file-size estimates are not trusted
# (compressed files look small, and a fact table could be picked as the
# broadcast side). Above the adaptive threshold, joins stay sort-merge joins,
# with skewed partitions split.
DEFAULT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(app_name: str = "examhall", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with ``DEFAULT_CONF`` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Set the runtime settings of ``DEFAULT_CONF`` on an existing session."""
    for key, value in DEFAULT_CONF.items():
        spark.conf.set(key, value)


def work_root(spark: SparkSession) -> str:
    """Shared folder for snapshots and checkpoints: the session's ``spark.checkpoint.dir``.

    On a cluster this must be set to a shared file system. Only a local session
    without the setting gets a fresh private folder, which is then recorded on
    the context so later calls agree.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    # The setting is fixed once the context runs, so the folder is recorded on the context.
    root = tempfile.mkdtemp(prefix="examhall-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def ship_by_value(module_name: str) -> None:
    """Send the Python functions of ``module_name`` to workers by value.

    Functions used in ``mapInPandas`` or ``applyInPandas`` are otherwise sent
    by reference, which needs this package installed on every worker.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def broadcast_if_small(df, max_rows: int = 1_000_000):
    """``broadcast(df)`` when it has at most ``max_rows`` rows (counted now), else ``df`` unchanged.

    For request tables and other inputs whose size is not known up front: the
    count is a cheap action on such inputs, and above the bound the join stays
    a shuffle join.
    """
    from pyspark.sql import functions as F

    return F.broadcast(df) if df.count() <= max_rows else df
