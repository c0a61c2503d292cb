"""Session settings and the shared working folder of the jobs."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every contrail session wants: UTC timestamps, adaptive execution
# (partition coalescing and skew-join splitting at run time) and Arrow for the
# few pandas paths.
DEFAULT_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "contrail",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the package defaults.

    On a cluster, pass ``master=None`` to keep what spark-submit configured.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local session without one gets a fresh private folder, so tests
    and single-machine runs work without setup; a cluster must configure it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="contrail-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under ``<checkpoint root>/contrail`` for job outputs and progress."""
    return "/".join([checkpoint_root(spark), "contrail", *parts])


def local_path(path: str) -> str | None:
    """The local file-system path of a ``file:`` URI or plain path, else None."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return path
    if "://" in path:
        return None
    return path


def complete_folders(spark: SparkSession, path: str, table: str = "") -> list[str]:
    """Names of the folders under ``path`` whose writing has finished.

    A folder is a table, or holds ``table``, which is written last.
    """
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path("/".join(filter(None, [path, "*", table, "_SUCCESS"])))
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    folders = [f.getPath().getParent() for f in found or []]
    return [(f.getParent() if table else f).getName() for f in folders]


def input_files(spark: SparkSession, pattern: str) -> list[tuple[str, int, int]]:
    """Path, length and time of change of the data files of a table or glob."""
    jvm = spark.sparkContext._jvm
    top = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = top.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for status in fs.globStatus(top) or []:
        for f in fs.listStatus(status.getPath()) if status.isDirectory() else [status]:
            if f.isFile() and not f.getPath().getName().startswith(("_", ".")):
                found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return sorted(found)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's file system so any store works."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
