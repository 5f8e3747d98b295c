"""Session helpers: building a session and finding shared working folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_DIRS: dict[str, str] = {}


def build_session(app_name: str = "reelpulse", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the settings every job here relies on.

    Adaptive execution re-plans joins and coalesces small shuffle partitions
    at run time; the session time zone is UTC so that timestamps print the
    same everywhere; stream state lives in RocksDB so that large keyword
    state spills to disk instead of filling executor memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # lower() through the JDK instead of ICU: same results for the text
        # handled here, without ICU's slow first use in every executor
        "spark.sql.icu.caseMappings.enabled": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach. Only
    a local-mode session without the setting gets a private folder, which is
    then registered as the checkpoint directory of the context.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    app = sc.applicationId
    if app not in _LOCAL_DIRS:
        _LOCAL_DIRS[app] = tempfile.mkdtemp(prefix="reelpulse-")
        sc.setCheckpointDir(_LOCAL_DIRS[app])
    return _LOCAL_DIRS[app]


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared root."""
    return f"{checkpoint_root(spark)}/reelpulse/{job}-{uuid.uuid4().hex[:12]}"


def _located(spark: SparkSession, path: str):
    """A path and the file system of whatever store it names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    store, target = _located(spark, path)
    return store.exists(target)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it doesn't exist."""
    store, target = _located(spark, path)
    return [found.getPath().getName() for found in store.listStatus(target)] if store.exists(target) else []


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself made."""
    store, target = _located(spark, path)
    store.delete(target, True)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Give a finished folder its final name, under which nothing exists yet.

    Readers see the whole folder or none of it where the store renames at once,
    as HDFS and local disks do."""
    files = spark._jvm.org.apache.hadoop.fs
    store, place = _located(spark, target)
    context = files.FileContext.getFileContext(store.getUri(), spark._jsc.hadoopConfiguration())
    context.rename(files.Path(source), place, spark.sparkContext._gateway.new_array(getattr(files, "Options$Rename"), 0))


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write a small intermediate table once, for results that use it more than once."""
    folder = work_dir(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
