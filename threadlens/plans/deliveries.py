"""Incremental batch updates to a scored table and daily report, including late-arriving data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.cluster import cached
from threadlens.functions.dates import utc_date
from threadlens.operators.comments import prepare_comments
from threadlens.operators.scoring import Model, score
from threadlens.operators.timeline import daily_shares
from threadlens.operators.totals import sum_totals, sum_columns, totals_by
from threadlens.plans.stages import AsParquet
from threadlens.sources.files import ManagedFolders
from threadlens.sources.stored_table import StoredTable

_PARQUET_BY_DATE = AsParquet(("date",))


class IncrementalDailyStore:
    """Scored rows partitioned by batch and date, along with their daily totals.

    Applying a batch updates the totals of affected dates only, without reading earlier scored rows.
    The totals and batch name are committed atomically, so an interrupted batch has no visible
    effect and applying a batch is idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str, model: Model):
        self._spark = spark
        self._scored_folder = f"{folder}/scored"
        self._days = StoredTable(spark, f"{folder}/days", key=["date"], n_parts=1)
        self._model = model

    def apply(self, batch_name: str, comments: DataFrame) -> None:
        """Filter, score and append a batch of raw comments, unless it was already applied."""
        applied_batches = self._days.note()
        if batch_name in applied_batches:
            return
        folder = ManagedFolders(self._spark, self._scored_folder).new()
        scored = score(prepare_comments(comments), self._model).withColumn(
            "date", utc_date()
        )
        with cached(scored):
            # Rebalance so that low-volume dates get one file and skewed dates span many tasks.
            by_date = scored.hint("rebalance", "date")
            _PARQUET_BY_DATE.save(
                self._spark, by_date, f"{self._scored_folder}/{folder}"
            )
            daily_totals = self._with_earlier_totals(totals_by(scored, "date"))
            self._days.merge(daily_totals, note=applied_batches | {batch_name: folder})

    def scored(self) -> DataFrame:
        """Return the scored rows of all batches. Filters on `date` use partition pruning."""
        paths = [
            f"{self._scored_folder}/{folder}" for folder in self._days.note().values()
        ]
        return reduce(
            DataFrame.union,
            [_PARQUET_BY_DATE.load(self._spark, path) for path in paths],
        )

    def report(self) -> DataFrame:
        """Return the daily report; `n_added` counts the rows added by the latest batch."""
        daily_totals = self._days.read(last_write="is_touched")
        n_added = F.when(F.col("is_touched"), F.col("n_added")).otherwise(0)
        return daily_shares(daily_totals.withColumn("n_added", n_added), "n_added")

    def _with_earlier_totals(self, batch_totals: DataFrame) -> DataFrame:
        increments = batch_totals.withColumn("n_added", F.col("n_comments"))
        if not self._days.exists():
            return increments
        return (
            increments.unionByName(self._days.read().withColumn("n_added", F.lit(0)))
            .groupBy("date")
            .agg(*sum_totals(), *sum_columns("n_added"))
            .filter(F.col("n_added") > 0)
        )
