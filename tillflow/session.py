"""Session settings and the shared working folder.

Jobs that write outputs, cut lineage or keep streaming state do so under the
shared folder the cluster names in ``spark.checkpoint.dir``. A session that
leaves it unset only gets a private folder when it runs in local mode.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution with skew splitting, and
# timestamps read back exactly as stored.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


# The private folder of each local application that names no shared one.
_private_dirs: dict[str, str] = {}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tillflow") -> SparkSession:
    """A local session for tests and small runs; clusters configure their own."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Also makes it the folder of ``DataFrame.checkpoint``. When the setting is
    missing, a local-mode session gets a fresh private folder; any other
    session must name one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = _private_dirs.get(spark.sparkContext.applicationId) or tempfile.mkdtemp(prefix="tillflow-")
        _private_dirs[spark.sparkContext.applicationId] = root
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, under the shared folder."""
    stamp = _dt.datetime.now().strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/tillflow-runs/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet under the shared folder and read again."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_time(now: _dt.datetime | None = None) -> _dt.datetime:
    """The job's run time, taken once and truncated to whole seconds."""
    now = now or _dt.datetime.now()
    return now.replace(microsecond=0)
