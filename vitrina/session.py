"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job assumes: UTC calendar arithmetic, adaptive execution (runtime
# broadcast decisions, partition coalescing, skew-join splitting even when the split
# costs one more shuffle, since one client or store may hold a third of all rows).
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Stream state (copy removal ids, per-session funnel flags) grows with the data:
    # RocksDB keeps it off the JVM heap and checkpoints it incrementally.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Shuffled bytes that one task should read at most. In the tasks that remove copies and sum, a
# sales line takes some forty times its shuffled bytes.
TASK_BYTES = 8 << 20


def bound_tasks(spark: SparkSession, source_bytes: int = 0) -> None:
    """Keep what a task reads of shuffled rows near ``TASK_BYTES``, however large the tables are.

    Spark only merges partitions: it may not merge more than that, and needs enough of them to begin
    with. Shuffled rows take up to four times the ``source_bytes`` that they have in their files.
    """
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    size = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(setting))
    if size > TASK_BYTES:
        spark.conf.set(setting, str(TASK_BYTES))
    setting = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    needed = 4 * source_bytes // TASK_BYTES
    if needed > int(spark.conf.get(setting, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(setting, str(needed))


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "vitrina",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for command-line runs and tests (no web UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Jobs that must write intermediate tables or streaming checkpoints put them here,
    so they survive the loss of an executor. On a cluster the folder is the cluster's
    setting and must be set. A folder without a scheme is completed by the file system that
    Spark takes it to be on, so that code which opens files itself finds the same folder.
    Only a local-mode session (one machine, as in tests) that
    has none gets a fresh scratch folder of its own.
    """
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="vitrina-local-"))
        folder = sc.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder all executors share")
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString().rstrip("/")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of ``spark``'s executors.

    Jobs that run Python inside tasks (per-series forecasting, stream state) call this
    first. The package is zipped once per application into the shared work folder and
    registered with ``addPyFile``, which distributes it to every executor.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import os
    import uuid
    import zipfile

    package = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package)
    target = f"{shared_dir(spark)}/vitrina-package-{uuid.uuid4().hex}"
    local_target = target.replace("file:", "", 1)
    if "://" in local_target:
        staging = tempfile.mkdtemp(prefix="vitrina-package-")
        archive = os.path.join(staging, "vitrina.zip")
    else:
        os.makedirs(local_target, exist_ok=True)
        archive = os.path.join(local_target, "vitrina.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
