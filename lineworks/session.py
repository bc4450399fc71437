"""Session settings and shared-folder helpers."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on: ANSI casts are avoided with try_cast, so these are about
# planning.  AQE re-plans joins from runtime sizes (its broadcast threshold is the size
# check) and splits skewed join partitions; timestamps are UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "lineworks", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def list_in_few_tasks(spark: SparkSession) -> None:
    """From now on, let this session share a long list of paths out over few tasks to list them.

    Spark's default is a task for each path, up to 10,000, and what a task sends to the driver
    besides its list is many times larger than the entry of one file.  More tasks than cores
    list nothing sooner.  A lower setting of the session's own holds.
    """
    most = max(64, spark.sparkContext.defaultParallelism)
    if int(spark.conf.get(_LISTING_TASKS)) > most:
        spark.conf.set(_LISTING_TASKS, str(most))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and staged data.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  There is
    no fallback to a machine-local folder: a job that needs shared space fails
    loudly when none is configured.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir)"
        )
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder, also set as the context's checkpoint folder if it has none."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder
