"""File system helpers for any Hadoop-compatible storage."""

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    resolved = spark._jvm.org.apache.hadoop.fs.Path(path)
    return resolved.getFileSystem(spark._jsc.hadoopConfiguration()), resolved


def qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify ``path`` with the file system and working directory that Spark I/O uses."""
    file_system, resolved = hadoop_path(spark, path)
    return file_system.makeQualified(resolved).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, resolved = hadoop_path(spark, path)
    return file_system.exists(resolved)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a directory in bytes."""
    file_system, resolved = hadoop_path(spark, path)
    return file_system.getContentSummary(resolved).getLength()


def list_committed_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of the subdirectories of ``parent`` with a ``_SUCCESS`` marker."""
    file_system, pattern = hadoop_path(spark, f"{parent}/*/_SUCCESS")
    markers = file_system.globStatus(pattern) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def write_marker(spark: SparkSession, path: str, content: str) -> None:
    """Write a short string, such as a run ID, to a marker file."""
    file_system, resolved = hadoop_path(spark, path)
    stream = file_system.create(resolved, True)
    try:
        stream.write(content.encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the text written by :func:`write_marker`, or ``None`` if the file does not exist."""
    file_system, resolved = hadoop_path(spark, path)
    if not file_system.exists(resolved):
        return None
    stream = file_system.open(resolved)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
