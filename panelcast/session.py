"""Session helpers: a tuned SparkSession and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the operators are designed around: AQE re-plans joins and shuffle
# partition counts at run time and splits skewed join partitions; the RocksDB
# state store keeps streaming state off the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    # let Spark remove checkpoint files of DataFrames that are no longer referenced
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "panelcast", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def session_conf(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Settings that hold for the jobs started inside the block."""
    before = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


FALLBACK_KEY = "panelcast.shared.dir"


def _configured_base(spark: SparkSession) -> str | None:
    return spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(FALLBACK_KEY, None)


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs write their tables and streaming progress there. When the setting is
    unset and Spark runs in local mode, a fresh folder is made once per session
    and used as the checkpoint folder; on a cluster the setting is required.
    """
    base = _configured_base(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="panelcast-")
        spark.conf.set(FALLBACK_KEY, base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return os.path.join(base.rstrip("/"), *parts) if parts else base


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """``df`` marked for broadcast only when it is proven small, else left to the planner.

    At most ``max_rows + 1`` rows are counted, so the check itself stays cheap;
    a larger table falls back to Spark's own choice (a shuffled join, or a
    broadcast that adaptive execution picks from measured sizes).
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder, lineage cut.

    Use it where several branches of one job read the same costly input: the
    branches then read the stored rows instead of recomputing them, and a lost
    executor does not force a recomputation from the source.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder for one run of ``job``, unique to that run."""
    return shared_dir(spark, "panelcast", job, uuid.uuid4().hex)
