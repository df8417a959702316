"""Paths on the cluster's file system (HDFS, object stores or local), through Hadoop's API."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder holding a completed Spark write."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [status.getPath().getName() for status in fs.listStatus(p)]


def versions(spark: SparkSession, path: str, prefix: str = "v=") -> list[int]:
    """Completed versions ``<path>/<prefix><n>`` in ascending order."""
    found = []
    for name in child_names(spark, path):
        if name.startswith(prefix) and name[len(prefix):].isdigit():
            if has_data(spark, f"{path.rstrip('/')}/{name}"):
                found.append(int(name[len(prefix):]))
    return sorted(found)


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file without a Spark job: to a temporary name, then renamed into place."""
    fs, p = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(path + ".tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(p):
        fs.delete(p, False)
    fs.rename(tmp, p)


def read_small_text(spark: SparkSession, path: str) -> str | None:
    """The content of a small text file, or None when it does not exist."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def run_concurrently(actions, threads: int = 8) -> list:
    """Results of independent Spark actions, run from driver threads at once; re-raises the first failure."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(actions)))) as pool:
        return [future.result() for future in [pool.submit(action) for action in actions]]


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a file or folder (recursively) if it exists."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
