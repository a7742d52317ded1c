"""Helpers for folders and small JSON metadata files on any Hadoop-compatible file system."""

import json
import re
import time
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    return bool(glob_paths(spark, escape_glob(path)))


def require_exists(spark: SparkSession, path: str, what: str) -> None:
    """Raise ``FileNotFoundError`` if the path is missing, using ``what`` to describe it in the message."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{what} not found at {path}")


def create(spark: SparkSession, path: str) -> None:
    """Create the folder and its parents if they do not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named subfolder of ``parent``. Only the subfolder is deleted on JVM exit."""
    path = f"{parent}/scratch-{uuid.uuid4().hex}"
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def name_of(path: str) -> str:
    """Return the basename of the path."""
    return path.rpartition("/")[2]


def get_max_file_number(spark: SparkSession, folder: str) -> int:
    """Return the highest numeric file name in the folder, or -1 if there is none."""
    return max(
        (
            int(name_of(path))
            for path in glob_paths(spark, f"{escape_glob(folder)}/[0-9]*")
        ),
        default=-1,
    )


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder, creating missing parent folders. Fails if the target already exists."""
    file_system, target = _get_fs_and_path(spark, new_path)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(
        _get_fs_and_path(spark, path)[1], target
    ):
        raise OSError(f"Cannot rename {path} to {new_path}")


def touch(spark: SparkSession, path: str) -> None:
    """Set a file's modification time later than that of any earlier touch. File times have millisecond resolution."""
    time.sleep(0.001)
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.setTimes(hadoop_path, time.time_ns() // 1_000_000, -1)


def get_fingerprint(spark: SparkSession, folder: str) -> str:
    """Return a fingerprint that changes when files are added to or removed from the folder."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    summary = file_system.getContentSummary(hadoop_path)
    return f"{summary.getFileCount()}-{summary.getLength()}-{file_system.getFileStatus(hadoop_path).getModificationTime()}"


def write_json(spark: SparkSession, path: str, value: object) -> None:
    """Atomically write a small JSON file. The path must not already exist."""
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    file_system, hadoop_path = _get_fs_and_path(spark, temp_path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(bytearray(json.dumps(value).encode()))
    rename(spark, temp_path, path)


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a small JSON file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def is_local(spark: SparkSession, path: str) -> bool:
    """Return whether the path is on a locally mounted file system rather than HDFS or an object store."""
    return _get_fs_and_path(spark, path)[0].getUri().getScheme() == "file"


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
