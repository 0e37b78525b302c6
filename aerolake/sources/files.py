"""Small-file utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

from pyspark.sql import SparkSession


def join(base_path: str, *parts: str) -> str:
    """Append segments to a path or URL."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, as required by the catalog."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def get_path_stats(spark: SparkSession, path: str) -> tuple[int, int, int] | None:
    """Return a path's modification time, file count and size, or None if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return None
    summary = fs.getContentSummary(hadoop_path)
    modified_at = fs.getFileStatus(hadoop_path).getModificationTime()
    return modified_at, summary.getFileCount(), summary.getLength()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """List the names of a directory's immediate files and subdirectories."""
    fs, hadoop_path = _resolve(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def list_files_recursive(spark: SparkSession, path: str) -> list[str]:
    """Recursively list file URIs, including hidden files that Spark's readers skip."""
    fs, hadoop_path = _resolve(spark, path)
    pending_dirs, file_uris = [hadoop_path], []
    while pending_dirs:
        for status in fs.listStatus(pending_dirs.pop()):
            if status.isDirectory():
                pending_dirs.append(status.getPath())
            else:
                file_uris.append(status.getPath().toUri().toString())
    return file_uris
