"""Utilities for small files on any Hadoop-compatible file system. Writes never overwrite."""

import json
import uuid
from collections.abc import Callable, Collection

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_name_suffixes(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """List the entry names in `folder` that start with `prefix`, with the prefix removed."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    names = (entry.getPath().getName() for entry in entries)
    return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]


def read_json(spark: SparkSession, path: str) -> dict:
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Write a JSON file atomically. Raises `FileExistsError` if `path` already exists."""
    file_system, target_path = _resolve_path(spark, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(json.dumps(document).encode())
    finally:
        stream.close()
    _commit_temp_path(file_system, temp_path, target_path)


def write_folder_atomically(
    spark: SparkSession, root: str, name: str, write_fn: Callable[[str], None]
) -> None:
    """Call `write_fn` on a hidden temporary folder under `root`, then rename it to `name`."""
    temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
    write_fn(temp_path)
    _commit_temp_path(
        *_resolve_path(spark, temp_path), _resolve_path(spark, f"{root}/{name}")[1]
    )


def _commit_temp_path(file_system, temp_path, target_path) -> None:
    if file_system.exists(target_path):
        raise FileExistsError(target_path.toString())
    if not file_system.rename(temp_path, target_path):
        raise OSError(f"could not create {target_path}")


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a string that changes when a file at or under `path` is added, removed or rewritten.

    Only names, sizes and modification times are read. A folder's listing is hashed in a Spark job,
    since it may contain millions of files.
    """
    file_system, hadoop_path = _resolve_path(spark, path)
    if file_system.isFile(hadoop_path):
        status = file_system.getFileStatus(hadoop_path)
        return f"{status.getPath()}:{status.getLen()}:{status.getModificationTime()}"
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return "{}:{}".format(*files_df.agg(F.count("*"), digest).first())


class ManagedFolders:
    """Allocates folders under `root` and restricts cleanup to the folders it allocated."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._names: set[str] = set()

    def new(self) -> str:
        """Allocate a folder name that is unique across attempts and runs."""
        name = f"data-{uuid.uuid4().hex}"
        self._names.add(name)
        return name

    def remove_all_but(self, retained_names: Collection[str]) -> None:
        for name in self._names.difference(retained_names):
            file_system, hadoop_path = _resolve_path(
                self._spark, f"{self._root}/{name}"
            )
            file_system.delete(hadoop_path, True)
            self._names.remove(name)
