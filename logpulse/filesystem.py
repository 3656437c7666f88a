"""Hadoop FileSystem helpers for operations the DataFrame API lacks, on any storage the session can access."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def is_file(spark: SparkSession, location: str) -> bool:
    file_system, path = resolve(spark, location)
    return file_system.isFile(path)


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = resolve(spark, location)
    return file_system.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    file_system, path = resolve(spark, folder)
    if not file_system.exists(path):
        return []
    apache = spark._jvm.org.apache
    entries = apache.hadoop.fs.FileUtil.stat2Paths(file_system.listStatus(path))
    if not len(entries):
        return []
    # Serialize to one string, "{entry,entry}", because fetching entries individually costs several JVM calls each.
    listing = apache.commons.lang3.ArrayUtils.toString(entries)
    return sorted(
        entry[:-1]
        for entry in listing.split(f"{entries[0].getParent().toString()}/")[1:]
    )


def read_text(spark: SparkSession, location: str) -> str:
    file_system, path = resolve(spark, location)
    with closing(file_system.open(path)) as stream:
        return stream.readAllBytes().decode()


def create_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file atomically, so readers never see a partial write."""
    temp_location = f"{location}.{uuid.uuid4().hex}"
    file_system, path = resolve(spark, temp_location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(text.encode())
    rename(spark, temp_location, location)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, raising `FileExistsError` if `target` exists."""
    (file_system, source_path), (_, target_path) = resolve(spark, source), resolve(
        spark, target
    )
    if file_system.exists(target_path):
        raise FileExistsError(target)
    if not (
        file_system.mkdirs(target_path.getParent())
        and file_system.rename(source_path, target_path)
    ):
        raise OSError(f"cannot rename {source} to {target}")


def remove(spark: SparkSession, own_location: str) -> None:
    """Recursively delete a file or directory. Use only on paths the caller created during this run."""
    file_system, path = resolve(spark, own_location)
    file_system.delete(path, True)


def resolve(spark: SparkSession, location: str):
    """Return the Hadoop `FileSystem` and `Path` for `location`."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
