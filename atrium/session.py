"""Session defaults and the shared work folder.

Jobs that write intermediate or output tables put them below the folder named by
``spark.checkpoint.dir``, which on a cluster must be shared storage every executor can
reach.  Only a local-mode session may fall back to a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Post-shuffle partitions are coalesced down to this size at least: small enough that a
    # few MB of page HTML still spread over every core for the Python-side table reader.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpointed intermediates are removed once the frames that use them are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def scale_conf(input_bytes: int, target_partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Settings sized for an input of ``input_bytes``: scan splits and shuffle partitions of
    about ``target_partition_bytes``, which adaptive execution then coalesces or splits.

    For 100 TB this gives about 400,000 initial shuffle partitions; adaptive execution merges
    the small ones, and skew handling splits a partition more than five times the median.
    """
    partitions = max(200, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes),
    }


def build_session(master: str = "local[*]", app_name: str = "atrium", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library's plans assume."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint dir).  When neither is set and
    the master is local, a new temporary folder is created and registered; on a cluster an
    unset folder is an error, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running atrium jobs")
    folder = tempfile.mkdtemp(prefix="atrium-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def materialize(df):
    """Checkpoint ``df`` to the shared checkpoint folder and return the checkpointed frame.

    Used where one expensive intermediate feeds two branches of a plan that Spark would
    otherwise compute twice; the checkpoint also cuts the lineage, so a lost executor
    re-reads files instead of recomputing the parse.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df, keys: list[str] | None = None, min_partitions: int | None = None):
    """Spread an input read as fewer partitions than the session has cores.

    A large table arrives as many file splits and is left alone.  A table stored as one
    Parquet row group is read by a single task, so CPU-heavy row work (regular expressions,
    HTML parsing) is hash-partitioned over all cores first.  Hashing on ``keys`` (rather
    than round-robin, which sorts rows first) is cheap, deterministic, and later
    aggregations or de-duplications on a superset of ``keys`` reuse it without another
    shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *keys) if keys else df.repartition(target)


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder path, unique to this call, below the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{label}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, *parts: str) -> bool:
    """Whether the path that ``parts`` make up exists, on whatever file system it lies."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(*parts))
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Plans that run Python on executors (the HTML table reader, streaming state functions)
    call this; it zips the package and registers it with ``addPyFile``, the programmatic
    form of ``--py-files``.  Set ``spark.atrium.shipPackage`` to ``false`` when the package
    is installed on the executors.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    if str(spark.conf.get("spark.atrium.shipPackage", "true")).lower() == "false":
        _SHIPPED.add(app)
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="atrium-pyfiles-")
    archive = os.path.join(folder, "atrium.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _dirs, files in os.walk(package_dir):
            if "__pycache__" in dirpath:
                continue
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
