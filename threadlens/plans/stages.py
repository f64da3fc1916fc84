"""Persisted pipeline stages, built once and reused until their inputs or settings change.

A stage's folder is named after its cache key: a hash of its step function, settings and input keys.
An input file's key is derived from its size and modification time. A change therefore invalidates
exactly the stages downstream of it, so no stage can be stale. A stage is complete only once it is
published, so an interrupted stage is rebuilt.
"""

import hashlib
import inspect
import json
import logging
from collections.abc import Callable, Sequence, Sized
from contextlib import suppress
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import threadlens
from threadlens.cluster import create_local_df
from threadlens.sources import files, schemas
from threadlens.sources.versions import VersionedOutput

logger = logging.getLogger(__name__)


def digest(*parts: Any) -> str:
    """Hash settings, keys or paths into a cache key that is usable as a folder name."""
    return hashlib.sha256(json.dumps(parts, sort_keys=True).encode()).hexdigest()[:20]


def _step_name(step: Callable) -> str:
    """Return the fully qualified name of a module-level step function.

    Lambdas have no unique name and closures can hide settings from the cache key, so both are
    rejected.
    """
    if not inspect.isfunction(step) or "<" in step.__qualname__:
        raise TypeError(
            f"{step!r} must be a module-level function that is given its settings"
        )
    return f"{step.__module__}.{step.__qualname__}"


class Input:
    """A lazily loaded stage input, with a cache key that changes whenever its value does."""

    def __init__(self, key: str, load: Callable[[], Any]):
        self.key = key
        self._load = load

    def get(self) -> Any:
        return self._load()

    def through(
        self, transform: Callable, *other_inputs: "Input", **settings: Any
    ) -> "Input":
        """Lazily apply `transform(*input_values, **settings)`, for steps too cheap to persist."""
        inputs = (self, *other_inputs)
        key = digest(_step_name(transform), [source.key for source in inputs], settings)
        return Input(
            key, lambda: transform(*[source.get() for source in inputs], **settings)
        )


def file_input(
    spark: SparkSession, paths: Sequence[str], load: Callable[[], DataFrame]
) -> Input:
    """Wrap `load` in an input keyed by the fingerprints of the files at `paths`."""
    return Input(digest([files.fingerprint(spark, path) for path in paths]), load)


def parquet_input(spark: SparkSession, fields: schemas.Fields, *paths: str) -> Input:
    return file_input(
        spark, paths, lambda: spark.read.schema(schemas.to_ddl(fields)).parquet(*paths)
    )


@dataclass(frozen=True)
class AsParquet:
    """Stores a DataFrame as Parquet, along with its schema."""

    partition_by: tuple[str, ...] = ()

    def save(self, spark: SparkSession, df: DataFrame, path: str) -> None:
        df.write.partitionBy(*self.partition_by).parquet(path)
        files.write_json(spark, f"{path}/_schema.json", df.schema.jsonValue())

    def load(self, spark: SparkSession, path: str) -> DataFrame:
        schema = StructType.fromJson(files.read_json(spark, f"{path}/_schema.json"))
        return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class AsJson:
    """Stores a small dataclass, such as a vocabulary or a classifier, as JSON."""

    kind: type

    def save(self, spark: SparkSession, value: Any, path: str) -> None:
        files.write_json(spark, f"{path}/value.json", vars(value))

    def load(self, spark: SparkSession, path: str) -> Any:
        return self.kind(**files.read_json(spark, f"{path}/value.json"))


class Workspace:
    """A root folder for stages. `actions` records, in order, those this run built or loaded."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.actions: dict[Stage, str] = {}

    def stage(
        self,
        name: str,
        build: Callable,
        *inputs: Input,
        form: AsParquet | AsJson | None = None,
        **settings: Any,
    ) -> "Stage":
        """Define a stage that persists `build(*input_values, **settings)`, as Parquet by default."""
        return Stage(self, name, build, inputs, settings, form or AsParquet())

    def log(self) -> DataFrame:
        """Return `stage`, `action` and `n_rows` per accessed stage; `n_rows` is null for models."""

        def build_log_entry(stage: Stage, action: str) -> DataFrame:
            value = stage.get()
            if isinstance(value, DataFrame):
                count_df = value.agg(F.count("*").alias("n_rows"))
            else:
                n_rows = len(value) if isinstance(value, Sized) else None
                count_df = create_local_df(self.spark, [[n_rows]], "n_rows bigint")
            return count_df.select(
                F.lit(stage.name).alias("stage"), F.lit(action).alias("action"), "*"
            )

        return reduce(
            DataFrame.union, [build_log_entry(*item) for item in self.actions.items()]
        )


class Stage(Input):
    """A persisted input. Nothing is built or read until its value or location is requested."""

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        build: Callable,
        inputs: Sequence[Input],
        settings: dict,
        form: AsParquet | AsJson,
    ):
        self.name = name
        self._workspace = workspace
        self._form = form
        self._build = lambda: build(*[source.get() for source in inputs], **settings)
        self._origin = {
            "step": _step_name(build),
            "inputs": [source.key for source in inputs],
            "settings": settings,
            "library": threadlens.__version__,
        }
        key = digest(name, self._origin)
        self._versions = VersionedOutput(
            workspace.spark, f"{workspace.root}/{name}/{key}"
        )
        super().__init__(key, lambda: form.load(workspace.spark, self.location()))

    def is_finished(self) -> bool:
        return self._versions.count() > 0

    def location(self) -> str:
        """Return the stage's output folder, building the stage first if necessary."""
        version = self._versions.latest()
        action = "loaded"
        if version is None:
            self._build_and_publish()
            version = self._versions.current()
            action = "built"
        if self not in self._workspace.actions:
            self._workspace.actions[self] = action
            logger.info("%s %s", action, self.name)
        return self._versions.path(version["folders"][0])

    def _build_and_publish(self) -> None:
        folder = self._versions.new_folder()
        self._form.save(
            self._workspace.spark, self._build(), self._versions.path(folder)
        )
        # A concurrent run may have published the same stage first; its output is equivalent.
        with suppress(FileExistsError):
            self._versions.publish([folder], **self._origin)
