"""Session helpers: a sensible local session and a shared work folder.

Jobs that write intermediate or exported data put it under the folder the
cluster names in ``spark.checkpoint.dir``. Only when that setting is absent,
as in a local test run, is a private folder created and registered.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(app: str = "vintagelake", cores: str = "*", partitions: int = 8) -> SparkSession:
    """A local session configured like the cluster: AQE on, UTC, no web UI."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared work folder, registering a private one only if none is set."""
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    if not configured:
        configured = spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all executors share")
    own = tempfile.mkdtemp(prefix="vintagelake-")
    spark.conf.set(_CHECKPOINT_KEY, own)
    spark.sparkContext.setCheckpointDir(own)
    return own


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared work folder for one run of a job."""
    return f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared work folder and read it back.

    This cuts the lineage in one job (an RDD checkpoint computes its input twice)
    and the stored copy carries file statistics, so later joins can be planned
    from real sizes and scans prune columns and push filters down.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def materialize_counted(df: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, also returning the row count, observed while writing."""
    spark = df.sparkSession
    path = run_folder(spark, name)
    seen = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path), int(seen.get["rows"])
