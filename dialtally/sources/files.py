"""Helpers for small metadata files and directory listings on Hadoop-compatible file systems."""

import uuid

from pyspark.sql import SparkSession


def join_path(directory: str, *names: str) -> str:
    """Join path segments with slashes, preserving URI schemes such as ``hdfs://``."""
    return "/".join([str(directory).rstrip("/"), *names])


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or ``[]`` if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_sibling_path(spark: SparkSession, directory: str, sibling: str) -> str:
    """Return ``parent/sibling/name`` for the directory ``parent/name``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    qualified_path = fs.makeQualified(hadoop_path)
    return join_path(
        qualified_path.getParent().toString(), sibling, qualified_path.getName()
    )


def move(spark: SparkSession, source_dir: str, target_dir: str) -> None:
    """Move a directory, raising ``FileExistsError`` if the target exists or the rename fails."""
    (fs, source), (_, target) = _resolve_hadoop_path(
        spark, source_dir
    ), _resolve_hadoop_path(spark, target_dir)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(f"Could not move {source_dir} to {target_dir}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_text_file(spark: SparkSession, directory: str, name: str, text: str) -> None:
    """Atomically create a small text file, raising ``FileExistsError`` if it already exists."""
    fs, temp_path = _resolve_hadoop_path(
        spark, join_path(directory, f"_draft-{uuid.uuid4().hex}")
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    path = join_path(directory, name)
    _, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"Another writer has created {path}")
