"""Session settings and shared working folders.

Jobs never pick a machine-local folder on a cluster: working output goes under
the session's ``spark.checkpoint.dir``, which a cluster points at shared
storage.  Only when that setting is absent (a laptop or a test run) is a fresh
local folder created and registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution (runtime re-planning,
# partition coalescing and skew-join splitting) and UTC timestamps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def cluster_conf(input_bytes: int, target_partition_bytes: int = 256 << 20, max_partitions: int = 100_000) -> dict:
    """Settings sized for a job reading ``input_bytes`` on a cluster.

    Shuffles start with about one partition per ``target_partition_bytes`` of
    input (adaptive execution then coalesces small ones and splits skewed
    ones), file scans are cut into splits of the same size, and joins are
    broadcast at run time only below the adaptive threshold.  At 100 TB this
    gives roughly 400,000 scan splits and the capped 100,000 shuffle
    partitions of about 1 GB of input each before coalescing.
    """
    partitions = max(8, min(max_partitions, -(-input_bytes // target_partition_bytes)))
    return {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 << 20),
    }


def local_session(app_name: str = "contrail", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests, with the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Where none is configured, a local session gets a fresh folder of its own;
    on a cluster that is an error, since executors don't share local folders.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="contrail-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_path(spark: SparkSession, name: str) -> str:
    """A path that does not exist yet, under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    sep = "" if root.endswith("/") else "/"
    return f"{root}{sep}{name}-{uuid.uuid4().hex[:12]}"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that a path belongs to (the default one if it names none), and the path in it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on the file system it belongs to."""
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath))
