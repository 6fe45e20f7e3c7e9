"""Session helpers: a tuned local session and the shared working folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings that matter for every job in the package: UTC everywhere (the feed
# timestamps are UTC), adaptive execution for runtime re-planning, skew-join
# splitting for the one hot ticker, streaming state kept in RocksDB (off the
# JVM heap, so large copy-check state does not strain executors), checkpoint
# files removed once nothing refers to them, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(app_name: str = "tickertape", master: str | None = None,
                shuffle_partitions: int | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Return the active session, or build one with the package defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", settings["spark.sql.session.timeZone"])
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Outputs, checkpoints and staging folders must be on storage that every
    machine sees, so there is no fallback to a local temporary folder.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all machines share, "
                           f"or {OUTPUT_ROOT_KEY} to one for job outputs")
    return root.rstrip("/")


# Version of the layout of stored outputs; a change of table layout takes a
# new version so that outputs written by an older layout are never merged
# with new ones.
LAYOUT_VERSION = "v5"


# Session setting that moves every job output under another folder, for
# example to keep a benchmark's outputs apart from production ones.
OUTPUT_ROOT_KEY = "spark.tickertape.outputRoot"


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder under the shared root for one job's outputs."""
    root = spark.conf.get(OUTPUT_ROOT_KEY, None)
    base = root.rstrip("/") if root else f"{checkpoint_root(spark)}/tickertape"
    return "/".join([base, LAYOUT_VERSION, *parts])


def input_key(base_dir: str) -> str:
    """A short stable key for an input folder, so each input has its own outputs."""
    norm = base_dir.rstrip("/").replace("file://", "").replace("file:", "")
    return "in-" + hashlib.sha1(norm.encode("utf-8")).hexdigest()[:12]


def job_dir(spark: SparkSession, base_dir: str, *parts: str) -> str:
    """Stable output folder of a job run over the input folder ``base_dir``.

    Reruns over the same input replace (or resume) their own outputs; runs
    over other inputs never mix with them.
    """
    return work_dir(spark, input_key(base_dir), *parts)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if a file or folder exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)
