"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from contextlib import closing

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def create_dir(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def create_temp_dir(spark: SparkSession, parent: str, name: str) -> str:
    """Create a directory that is deleted on application exit. Fail if it already exists."""
    temp_dir = f"{parent.rstrip('/')}/{name}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
    if fs.exists(hadoop_path):
        raise FileExistsError(temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


def remove_temp_dir(spark: SparkSession, folder: str) -> None:
    """Immediately delete a directory created by ``create_temp_dir``. No-op for any other path."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, using Spark's default scheme and working directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file. Fail if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within the same file system."""
    fs, hadoop_path = _get_fs_and_path(spark, source)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
