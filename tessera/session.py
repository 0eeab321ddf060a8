"""Session helpers and the shared work folder used for checkpoints and job output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Folders that ``fresh_dir`` named in this process; only these may be removed.
_OWN: set[str] = set()


def build_session(master: str | None = None, app_name: str = "tessera",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings these jobs assume.

    UTC session time, adaptive execution with skew-join splitting and no web UI.
    On a cluster, leave ``master`` unset and pass the shared ``checkpoint_dir``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    work_root(spark)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the folder the cluster names (``SparkContext`` checkpoint dir or the
    ``spark.checkpoint.dir`` setting). Where neither is set, a session whose
    tasks all run inside this machine's process gets a private folder; on a
    cluster that is an error, since executors would write to their own disks.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
                raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
            configured = tempfile.mkdtemp(prefix="tessera-")
        sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root for one run of one job."""
    path = f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    _OWN.add(path)
    return path


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet and read it back.

    Cuts the lineage like a checkpoint, in columnar form, so later readers
    prune columns and lost executors cost no recomputation.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``fresh_dir`` named in this process; anything else is refused."""
    if path not in _OWN:
        raise ValueError(f"not made by this process: {path}")
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
    _OWN.discard(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` in any session: the shared folder is settled first."""
    work_root(df.sparkSession)
    return df.checkpoint()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path`` on whatever file system it names; none if it doesn't exist."""
    if not path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(hpath)]
