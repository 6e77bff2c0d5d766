"""File utilities built on the Hadoop FileSystem API, so they support any Spark path."""

from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a directory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, old: str, path: str) -> None:
    """Rename a file or directory to ``path``, which must not already exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.rename(get_fs_and_path(spark, old)[1], hadoop_path):
        raise OSError(f"cannot rename {old} to {path}")


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small UTF-8 file, creating parent directories as needed."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file as bytes."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()
