"""Session settings and the shared work folder for checkpoints and outputs."""

from __future__ import annotations

import tempfile
import uuid
import warnings

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Settings every job relies on: UTC so that windows are epoch-aligned, AQE so
# that shuffle partitions shrink or split at run time, and RocksDB for
# streaming state that can outgrow memory.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "windtally", master: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Windows and hour buckets are defined in UTC: switch the session to UTC."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    if tz not in ("UTC", "Etc/UTC", "GMT", "Z", "+00:00"):
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Streaming checkpoints, upserted targets and lineage cuts all live there.
    When the setting is absent on a single machine (a laptop or a unit test) a
    private folder is created and registered as the checkpoint folder, with a
    warning; on a cluster that is an error.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    local = tempfile.mkdtemp(prefix="windtally-")
    warnings.warn(f"spark.checkpoint.dir is not set; using {local}", stacklevel=2)
    spark.sparkContext.setCheckpointDir(local)
    return local


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Used where one intermediate result feeds several branches of a plan: it
    is computed once, later stages read it with column pruning and
    statistics, and a lost executor costs a re-read instead of recomputing
    the lineage.
    """
    target = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(target)
    return df.sparkSession.read.parquet(target)


def read_or_empty(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """A Parquet table, or no rows if nothing has been written to ``path`` yet.

    Any other failure to read it is an error: state must not be taken for empty.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_once(df: DataFrame, target: str) -> DataFrame:
    """What ``target`` holds; the first time, ``df`` is written there."""
    spark = df.sparkSession
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{target.rstrip('/')}/_SUCCESS")
    if not done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done):
        df.write.mode("overwrite").parquet(target)
    return spark.read.schema(df.schema).parquet(target)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files in a folder; 0 if it does not exist."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.getContentSummary(folder).getLength() if files.exists(folder) else 0


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written in this run and no longer needs."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
