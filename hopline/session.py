"""Helpers around the caller's SparkSession.

The library never creates or stops a session.  Jobs that must materialise
intermediate results (iterative algorithms, staged responses, layer outputs of
a demo run) write them under the shared folder the cluster names in
``spark.checkpoint.dir``, never under a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the running SparkContext (``spark.checkpoint.dir`` or an earlier
    ``setCheckpointDir``).  Only a local-mode session without one gets a fresh
    folder of its own; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hopline-ckpt-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the checkpoint folder for one run's output."""
    return f"{checkpoint_root(spark).rstrip('/')}/hopline-{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint folder and return a
    DataFrame that reads it back, so iterative plans do not grow and lost
    executors do not force recomputation from the start.

    The rows are persisted while the checkpoint is written, so the plan runs
    once rather than once for the action and again for the checkpoint files;
    the persisted copy is dropped as soon as the files exist."""
    checkpoint_root(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def qualified_path(spark: SparkSession, path: str) -> str:
    """The path with its scheme and, where it has one, its host."""
    fs, jpath = _hadoop_fs(spark, path)
    return str(fs.makeQualified(jpath).toString()).rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.getFileStatus(jpath).isDirectory())


def modification_time(spark: SparkSession, path: str) -> int | None:
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return None
    return int(fs.getFileStatus(jpath).getModificationTime())


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    fs, jpath = _hadoop_fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, jsrc = _hadoop_fs(spark, src)
    _, jdst = _hadoop_fs(spark, dst)
    parent = jdst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(jsrc, jdst))


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run."""
    fs, jpath = _hadoop_fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Contents of a small marker file, None when it does not exist."""
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return None
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(fs.open(jpath), "UTF-8")
    )
    try:
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(str(line))
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        reader.close()


def create_marker(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small file unless it exists; false if it does.

    The text is written under a hidden name and then renamed, so the file is
    either whole or absent, and of several writers that try at once only one
    succeeds (on stores that rename atomically)."""
    fs, jpath = _hadoop_fs(spark, path)
    hidden = f"{path.rsplit('/', 1)[0]}/.{uuid.uuid4().hex}"
    write_marker(spark, hidden, text)
    jvm = spark.sparkContext._jvm
    never = jvm.org.apache.hadoop.fs.Options.Rename.NONE
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = never
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(jpath.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        files.rename(_hadoop_fs(spark, hidden)[1], jpath, options)
        return True
    except Py4JJavaError as error:
        delete_own(spark, hidden)
        if fs.exists(jpath):
            return False
        raise error


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``, sorted, without hidden ones; none if it doesn't exist."""
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(jpath))
    return sorted(name for name in names if not name.startswith("."))
