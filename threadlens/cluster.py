"""Spark session utilities: shared scratch storage, repartitioning and concurrent jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark import RDD, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadlens.sources.files import ManagedFolders

BROADCAST_ROWS_SETTING = "spark.threadlens.broadcastRows"
_DEFAULT_BROADCAST_ROWS = 1_000_000


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _get_local_temp_dir()
    return f"{root.rstrip('/')}/threadlens-{sc.applicationId}"


@cache
def _get_local_temp_dir() -> str:
    return f"file://{tempfile.mkdtemp(prefix='threadlens-')}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Truncate lineage by writing Parquet to the shared directory, which survives executor loss.

    This also helps joins: Spark can use the table's actual size when choosing a broadcast join, and
    skew join optimisation applies to a materialised table but not to an in-flight aggregation.
    """
    path = new_scratch_path(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def fits_broadcast(spark: SparkSession, n_rows: int) -> bool:
    """Return whether `n_rows` narrow, numeric rows are within the broadcast threshold."""
    return n_rows <= int(
        spark.conf.get(BROADCAST_ROWS_SETTING, str(_DEFAULT_BROADCAST_ROWS))
    )


class MaterializedTable(NamedTuple):
    """A DataFrame materialised in the shared directory, with its row count."""

    rows: DataFrame
    n_rows: int

    @property
    def is_small(self) -> bool:
        return fits_broadcast(self.rows.sparkSession, self.n_rows)

    @property
    def join_side(self) -> DataFrame:
        """Join input for narrow rows: broadcast if small, otherwise shuffled with skew handling."""
        return F.broadcast(self.rows) if self.is_small else self.rows


def save_table(rows: DataFrame, prefix: str) -> MaterializedTable:
    """Like `materialize`, but also count the rows during the write."""
    return _write_and_count(rows, new_scratch_path(rows.sparkSession, prefix))


class Scratch:
    """Context manager for a job's intermediate tables, which are deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._root = get_shared_dir(spark)
        self._folders = ManagedFolders(spark, self._root)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self._folders.remove_all_but(())

    def save(self, rows: DataFrame) -> MaterializedTable:
        return _write_and_count(rows, f"{self._root}/{self._folders.new()}")

    def save_objects(self, rdd: RDD) -> RDD:
        path = f"{self._root}/{self._folders.new()}"
        rdd.saveAsPickleFile(path, batchSize=1)
        return rdd.context.pickleFile(path, minPartitions=1)


def _write_and_count(rows: DataFrame, path: str) -> MaterializedTable:
    metrics = Observation()
    rows.observe(metrics, F.count("*").alias("n_rows")).write.parquet(path)
    return MaterializedTable(
        rows.sparkSession.read.schema(rows.schema).parquet(path), metrics.get["n_rows"]
    )


def spread(scan: DataFrame) -> DataFrame:
    """Repartition a file scan that has too few partitions for expensive text processing.

    A scan that already uses more than half of the cores is returned unchanged, so this never
    shuffles large inputs.
    """
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan
        if 2 * scan.rdd.getNumPartitions() > parallelism
        else scan.repartition(parallelism)
    )


@contextmanager
def cached(rows: DataFrame):
    """Persist a DataFrame for reuse across jobs within a `with` block, then unpersist it."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, action: Callable, items: Iterable, max_workers: int = 8
) -> list:
    """Run a Spark action per item, `max_workers` at a time, and return results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation of settings or model parameters, readable without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    columns = [*zip(*rows, strict=True)] or [()] * len(struct_type)
    return spark.createDataFrame(
        pa.table(columns, schema=to_arrow_schema(struct_type)), struct_type
    )
