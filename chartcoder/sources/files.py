"""Lightweight metadata operations on any Hadoop-compatible file system. None of these helpers delete files."""

from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = ("_", ".")


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def move_path(spark: SparkSession, src_path: str, dst_path: str) -> None:
    """Move a file or directory within one file system. The destination must not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, src_path)
    if exists(spark, dst_path) or not fs.rename(
        hadoop_path, resolve_hadoop_path(spark, dst_path)[1]
    ):
        raise OSError(f"cannot move {src_path} to {dst_path}")


def get_total_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small file, or an empty string if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def find_first_data_file(spark: SparkSession, path: str) -> str:
    """Return the first non-empty data file found at or under ``path``, without listing every file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        file_iterator = fs.listFiles(hadoop_path, True)
        while file_iterator.hasNext():
            status = file_iterator.next()
            if status.getLen() and not status.getPath().getName().startswith(
                _HIDDEN_PREFIXES
            ):
                return status.getPath().toString()
    raise FileNotFoundError(f"there are no data files at {path}")
