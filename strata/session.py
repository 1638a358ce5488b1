"""Session settings and the shared work folder.

Jobs in this library write intermediate and final tables under one shared
folder: the one the cluster names in ``spark.checkpoint.dir``. When that
setting is absent on a single machine (a laptop or a unit test), a private folder is created and
registered as the checkpoint directory, so ``DataFrame.checkpoint()`` works the
same way everywhere.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC session clock, adaptive execution with
#: skew-join splitting, and partial aggregation (on by default).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}
#: Shuffles are cut at least this fine. Adaptive execution merges small partitions
#: but doesn't cut large ones, so with few a task's memory grows with the tables.
SHUFFLE_PARTITIONS = 600
#: Bytes of a table or of a shuffle for one task; it may have to sort all their rows.
TASK_BYTES = 16 << 20
#: The JVM compiles no method with more bytecode than this and interprets it, many times
#: slower. Above it Spark generates smaller methods, as for the typing of many columns.
METHOD_BYTES = 8000
#: A task that writes rows to up to this many folders keeps their files open side by
#: side; for more it sorts its rows by folder.
OPEN_FILES = 4


def build_session(master: str = "local[*]", app: str = "strata",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Pin the time zone that results depend on, and keep the share of one task
    small however large the tables are. Sizes that the session already sets stay."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    partitions = max(SHUFFLE_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    for key, value in (("spark.sql.adaptive.coalescePartitions.initialPartitionNum", partitions),
                       ("spark.sql.adaptive.advisoryPartitionSizeInBytes", TASK_BYTES),
                       ("spark.sql.files.maxPartitionBytes", TASK_BYTES),
                       ("spark.sql.codegen.hugeMethodLimit", METHOD_BYTES),
                       ("spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES)):
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, str(value))


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Reads the session's checkpoint directory. Only when none is configured is a
    private folder made and registered (tests and single machines).
    """
    jsc = spark.sparkContext._jsc.sc()
    current = jsc.getCheckpointDir()
    if current.isDefined():
        return current.get().rstrip("/")
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    base = configured or tempfile.mkdtemp(prefix="strata-")
    spark.sparkContext.setCheckpointDir(base)
    return jsc.getCheckpointDir().get().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the shared folder for one job run."""
    return f"{shared_dir(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"


def run_concurrently(tasks: Sequence[Callable[[], object]], limit: int = 4) -> list:
    """Run independent driver-side job chains at the same time and return their
    results in order. Spark schedules the jobs of all threads together, so
    small stages of one chain fill cores another chain leaves idle."""
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(limit, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
