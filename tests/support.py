"""Helpers for building small test tables and comparing results regardless of row order."""

import math
import uuid
from collections import Counter
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from threadlens.cluster import get_shared_dir, create_local_df
from threadlens.operators.scoring import LinearModel
from threadlens.queries import equivalent_sql
from threadlens.sources import schemas

_ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64(), "double": pa.float64()}
# Upper bound on the metrics overhead each task sends to the driver, regardless of its result.
_TASK_REPORT_BYTES = 10_000

# 2017-01-01 UTC.
NEW_YEAR_TIMESTAMP = 1_483_228_800

# Predicts every positive tag for the word "good" and every negative tag for "bad".
STUB_SENTIMENT_MODEL = LinearModel(
    ["good", "bad"], np.array([[9.0, 0.0], [0.0, 9.0]] * 3), [-5.0] * 6
)


def make_comment(id: str, body: str | None = "plain", **overrides) -> dict:
    """Build a synthetic raw comment row with sensible defaults."""
    defaults = {
        "author": "ann",
        "created_utc": NEW_YEAR_TIMESTAMP,
        "score": 1,
        "retrieved_on": NEW_YEAR_TIMESTAMP + 60,
    }
    return (
        {"id": id, "body": body, "link_id": "t3_a", "parent_id": "t3_a"}
        | defaults
        | overrides
    )


def create_comments_df(spark: SparkSession, comments: list[dict]) -> DataFrame:
    rows = [[row.get(name) for name in schemas.COMMENTS] for row in comments]
    return create_local_df(spark, rows, schemas.to_ddl(schemas.COMMENTS))


def write_rows(path: Path, fields: schemas.Fields, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in fields.items()}
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write every corpus table as Parquet. Tables missing from `tables` are written empty."""
    for name, fields in schemas.TABLES.items():
        write_rows(folder / f"{name}.parquet", fields, tables.get(name, []))
    return str(folder)


def write_lines(path: Path, lines: list[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of every file under `folder`, for detecting changes."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def list_scratch_tables(spark: SparkSession) -> set[Path]:
    """Return the table paths in the session's shared directory, excluding saved stages."""
    return {
        path for path in Path(get_shared_dir(spark)).glob("*") if path.name != "stages"
    }


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


@contextmanager
def traffic(spark: SparkSession):
    """Yield a Counter of `to_driver` and `shuffled` bytes for the block's jobs, filled on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in filter(
        tracker.getStageInfo, {sid for job in jobs for sid in job.stageIds}
    ):
        stage = store.lastStageAttempt(stage_id)
        result_bytes = max(
            0, stage.resultSize() - _TASK_REPORT_BYTES * stage.numTasks()
        )
        metrics.update(to_driver=result_bytes, shuffled=stage.shuffleWriteBytes())
    assert metrics, "no job ran"


def assert_same_rows(actual, expected) -> None:
    """Assert that DataFrames or lists of tuples are equal as multisets, within float tolerance."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, sql_file: Path, folder: str) -> None:
    for name, statement in equivalent_sql.load_with_dependencies(sql_file).items():
        sql_tables(folder).execute(f"CREATE TABLE IF NOT EXISTS {name} AS {statement}")
    expected = sql_tables(folder).table(sql_file.stem)
    assert result.columns == expected.columns
    assert_same_rows(result, expected.fetchall())


@cache
def sql_tables(folder: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each table in `folder`.

    The connection is cached per folder so that shared intermediate tables are computed once.
    """
    connection = duckdb.connect()
    for name in schemas.TABLES:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sorted_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            round(value, 8) for value in row if isinstance(value, float)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )
