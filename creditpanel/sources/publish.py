"""Publishing results whole: readers see the last complete version, or the new one, never a part.

A published folder holds ``version=<n>`` folders.  A version counts once its
``_SUCCESS`` mark exists, which is written last.  Older versions stay readable for jobs
that have begun with them; removing them is left to whoever owns the folder.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import SparkSession

DONE = "_SUCCESS"


def _folder(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def _numbers(spark: SparkSession, root: str) -> list[int]:
    fs, path = _folder(spark, root)
    if not fs.exists(path):
        return []
    names = [re.fullmatch(r"version=(\d+)", entry.getPath().getName()) for entry in fs.listStatus(path)]
    return sorted(int(name[1]) for name in names if name)


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The folder of the last complete version, or ``None``."""
    for number in reversed(_numbers(spark, root)):
        fs, mark = _folder(spark, f"{root}/version={number}/{DONE}")
        if fs.exists(mark):
            return f"{root}/version={number}"
    return None


def publish(spark: SparkSession, root: str, write: Callable[[str], None]) -> str:
    """Let ``write(folder)`` fill a new version, then make it the latest.

    ``write`` puts its output below the folder that it is given.  If it fails, what it
    wrote is removed, the error is raised, and the earlier version stays the latest.
    """
    number = max(_numbers(spark, root), default=0) + 1
    path = f"{root}/version={number}"
    fs, folder = _folder(spark, path)
    fs.mkdirs(folder)
    try:
        write(path)
    except BaseException:
        fs.delete(folder, True)
        raise
    _folder(spark, f"{path}/{DONE}")[0].create(_folder(spark, f"{path}/{DONE}")[1], False).close()
    return path
