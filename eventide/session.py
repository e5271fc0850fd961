"""Session helpers: sensible defaults and the shared folder for job state."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app_name: str = "eventide", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None,
                  rocksdb_state: bool = False) -> SparkSession:
    """Create (or reuse) a session with UTC time, AQE and no web UI.

    On a cluster leave ``master`` unset so that spark-submit decides; size
    ``shuffle_partitions`` to the data (AQE coalesces small partitions anyway).
    ``rocksdb_state`` keeps streaming state in RocksDB on local disk instead of
    executor memory, for jobs with many open keys (the activity summary keys
    by user).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if rocksdb_state:
        conf["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB_STATE_STORE
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_state_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and intermediate tables.

    It is the folder the session names as its checkpoint directory
    (``SparkContext.setCheckpointDir`` or ``spark.checkpoint.dir``). Streaming
    checkpoints, replay staging and sink tables must survive the loss of an
    executor, so they never go to a machine-local temporary folder.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path:
            if not spark.sparkContext.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            # One machine: a folder beside the session's tables will do.
            warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
            path = f"{warehouse}/_eventide_state"
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir() or path
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder under the shared state folder."""
    return f"{shared_state_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and read it from there.

    Used where one intermediate result feeds several branches of a plan:
    without it each branch would rescan and re-decode the feed, since column
    pruning shapes the branches differently and Spark cannot share them. A
    reliable checkpoint survives the loss of executors.
    """
    shared_state_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the finished tables directly under ``path``; none when it doesn't exist."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    found = [f.getPath() for f in files.listStatus(folder) if f.isDirectory()]
    return [p.getName() for p in found if files.exists(spark._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))]


def number_table(spark: SparkSession, rows: list[tuple[int | None, ...]], schema: str):
    """A small table of whole numbers as a part of the plan, so that no Python workers start for it.

    ``schema`` names the columns and their types, as in ``"step int, mark long"``.
    """
    if not rows:
        return spark.createDataFrame([], schema)
    columns = [column.split() for column in schema.split(",")]
    values = ", ".join("(" + ", ".join("NULL" if v is None else f"{v}L" for v in row) + ")" for row in rows)
    return spark.sql(f"SELECT {', '.join(f'CAST({name} AS {kind}) AS {name}' for name, kind in columns)} "
                     f"FROM VALUES {values} AS t({', '.join(name for name, _ in columns)})")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path`` on any store that Spark reaches."""
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    return file.getFileSystem(spark._jsc.hadoopConfiguration()).exists(file)


def on_local_disk(spark: SparkSession, path: str) -> bool:
    """Whether Spark reaches ``path`` as a local or mounted folder."""
    return spark._jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark._jsc.hadoopConfiguration()).getScheme() == "file"


def small_text(spark: SparkSession, path: str) -> str:
    """The text of one small file on any store that Spark reaches, without a Spark job."""
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    stream = file.getFileSystem(spark._jsc.hadoopConfiguration()).open(file)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
