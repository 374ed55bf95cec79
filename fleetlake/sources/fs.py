"""Small file-system checks through the session's Hadoop configuration.

They work for any Hadoop URI the cluster can reach (hdfs://, s3a://, file:).
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def split_file(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """The folder and the name of a file; any other path as it is, without a name."""
    fs, p = _fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return fs.makeQualified(p).getParent().toString(), p.getName()
    return path, None


def has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder holding any visible file or folder."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return False
    return any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(p))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible folders directly below ``path``."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p)
                  if s.isDirectory() and not s.getPath().getName().startswith(("_", ".")))


def data_file_count(spark: SparkSession, path: str) -> int:
    """Number of visible data files below ``path`` (recursively)."""
    fs, p = _fs(spark, path)
    it = fs.listFiles(p, True)
    n = 0
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith(("_", ".")):
            n += 1
    return n


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def order_files(spark: SparkSession, folders: list[str], step_millis: int = 10) -> None:
    """Give the files of each folder a later modification time than those of the folder before it."""
    if not folders:
        return
    fs, _ = _fs(spark, folders[0])
    first = None
    for i, folder in enumerate(folders):
        for status in fs.listStatus(_fs(spark, folder)[1]):
            first = first or status.getModificationTime() - step_millis * len(folders)
            fs.setTimes(status.getPath(), first + i * step_millis, -1)
