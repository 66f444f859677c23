"""Session helpers: a configured SparkSession and run-scoped storage folders.

Jobs that need to write an intermediate or final table (loads, lineage cuts,
stream checkpoints) place it under the shared folder that the cluster names in
``spark.checkpoint.dir``.  On a cluster that folder lives on shared storage, so
a lost executor never takes a written table with it.  Only where the setting is
unset (a laptop, a test) do we fall back to a fresh folder of our own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
BATCH_CONF, BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", 500


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "ledgerloom") -> SparkSession:
    """A session with the settings every job here assumes: UTC, AQE on, UI off."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Documents can hold tens of thousands of words; smaller Arrow batches keep
        # a Python worker's memory bounded when texts are long.
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "2048")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    When the setting is missing, a local folder is created only for a
    ``local[...]`` master (a laptop or a test run); on a cluster a missing
    setting is an error, because a machine-local folder would not survive the
    loss of that machine.
    """
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder (for example on HDFS or object storage)")
        current = tempfile.mkdtemp(prefix="ledgerloom-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, current)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(current)
    return current


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of one job, under the checkpoint folder.

    Each run gets its own folder, so a rerun never has to delete anything and a
    job never reads a path it is overwriting.
    """
    root = ensure_checkpoint_dir(spark)
    path = os.path.join(root, "runs", f"{name}-{uuid.uuid4().hex[:12]}")
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path leads to a single file, on any file system Spark can reach."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(files.exists(hpath) and files.getFileStatus(hpath).isFile())


def small_batches(df: DataFrame) -> DataFrame:
    """``df`` itself, once its session hands rows to Python in batches that long texts can't swell.

    A batch is held several times over, by the JVM and by its Python worker.
    Lower limits that the session already has are left alone.
    """
    conf = df.sparkSession.conf
    if not 0 < int(conf.get(BATCH_CONF)) <= BATCH_ROWS:
        conf.set(BATCH_CONF, str(BATCH_ROWS))
    return df
