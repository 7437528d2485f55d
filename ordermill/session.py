"""Where jobs keep their working files.

Jobs that write (lake tables, stages, checkpoints) do so under the session's
``spark.checkpoint.dir``, which on a cluster names a shared folder every
executor can reach.  When it is unset and Spark runs in local mode (tests,
a laptop), a fresh local folder is chosen and set; on a cluster an unset
directory is an error rather than a silent machine-local fallback.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder for this job")
        root = tempfile.mkdtemp(prefix="ordermill-")
        try:
            spark.conf.set(CHECKPOINT_CONF, root)
        except Exception:
            pass  # some deployments refuse runtime changes of core settings
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, uniquely named folder for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return fs.exists(p)


def list_data_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """(path, bytes) of the visible data files directly under `path`."""
    fs, p = hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isFile() and not name.startswith(("_", ".")):
            out.append((st.getPath().toString(), st.getLen()))
    return out


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible folders directly under `path`."""
    fs, p = hadoop_fs(spark, path)
    names = [(st.getPath().getName(), st.isDirectory()) for st in fs.listStatus(p)] if fs.exists(p) else []
    return sorted(name for name, is_folder in names if is_folder and not name.startswith(("_", ".")))


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file."""
    fs, p = hadoop_fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that readers find whole or not at all."""
    unfinished = f"{path}.{uuid.uuid4().hex[:12]}"
    fs, p = hadoop_fs(spark, unfinished)
    stream = fs.create(p)
    stream.write(bytearray(text, "utf-8"))
    stream.close()
    rename(spark, unfinished, path)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = hadoop_fs(spark, src)
    _, d = hadoop_fs(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise RuntimeError(f"could not rename {src} to {dst}")


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (stages, scratch), never input data."""
    fs, p = hadoop_fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def run_together(spark: SparkSession, writes: list[Callable[[], None]]) -> None:
    """Run writes that don't need each other at once, so that the last tasks of one leave no executors idle.

    All are run to their end; then the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(max(1, len(writes))) as threads:
        started = [threads.submit(inheritable_thread_target(spark)(write)) for write in writes]
    for write in started:
        write.result()
