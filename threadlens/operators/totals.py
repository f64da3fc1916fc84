"""Flag count aggregations shared by the reports.

A totals DataFrame has grouping keys, `n_comments` and one `<tag>_count` per tag. Totals are
additive, so each task pre-aggregates its rows before the shuffle regardless of key skew, one pass
covers all six tags, and coarser reports are rolled up from finer totals. Shares are computed from
integer counts in the final step, which makes them independent of row order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.tags import SUBJECTS, TAGS, polar_tags, tag_columns

TOTAL_COLUMNS = ("n_comments", *tag_columns("count"))


def count_flags() -> list[Column]:
    """Return aggregate expressions that compute totals from scored rows."""
    counts = [
        F.count_if(F.col(tag.flag) == 1).alias(tag.column("count")) for tag in TAGS
    ]
    return [F.count("*").alias("n_comments"), *counts]


def sum_totals() -> list[Column]:
    """Return aggregate expressions that roll totals up to a coarser grain."""
    return sum_columns(*TOTAL_COLUMNS)


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, keeping its original name."""
    return [F.sum(name).alias(name) for name in names]


def totals_by(scored: DataFrame, *keys: Column | str) -> DataFrame:
    return scored.groupBy(*keys).agg(*count_flags())


def share(count_col: str = "count") -> Column:
    return F.col(count_col) / F.col("n_comments")


def tag_shares() -> list[Column]:
    """Return the six `<tag>_share` expressions for a totals DataFrame."""
    return [share(tag.column("count")).alias(tag.column("share")) for tag in TAGS]


def unpivot_by_tag(df: DataFrame, *suffixes: str) -> DataFrame:
    """Unpivot the `<tag>_<suffix>` columns into one row per `tag`, with one column per suffix."""
    stack_args = [
        arg for tag in TAGS for arg in (F.lit(tag.name), *map(tag.column, suffixes))
    ]
    stacked = F.stack(F.lit(len(TAGS)), *stack_args).alias("tag", *suffixes)
    wide_cols = [name for suffix in suffixes for name in tag_columns(suffix)]
    return df.select("*", stacked).drop(*wide_cols)


def unpivot_by_subject(df: DataFrame, suffix: str = "count") -> DataFrame:
    """Unpivot `<tag>_<suffix>` into one row per `subject`, with `positive` and `negative`."""
    stack_args = [
        arg
        for subject in SUBJECTS
        for arg in (
            F.lit(subject),
            *[tag.column(suffix) for tag in polar_tags(subject)],
        )
    ]
    stacked = F.stack(F.lit(len(SUBJECTS)), *stack_args).alias(
        "subject", "positive", "negative"
    )
    return df.select("*", stacked).drop(*tag_columns(suffix))


def subject_shares(
    totals: DataFrame, *columns: str, names: tuple[str, str] = ("avg_pos", "avg_neg")
) -> DataFrame:
    """Select `subject`, `columns`, and the positive and negative shares aliased as `names`."""
    return unpivot_by_subject(totals).select(
        "subject",
        *columns,
        share("positive").alias(names[0]),
        share("negative").alias(names[1])
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    metric_col: str,
    tie_break_col: str,
    top_n: int,
) -> DataFrame:
    """Return the `top_n` rows with the highest `metric_col` per group, ranked from 1 in `place`.

    Spark applies the limit in every task before the shuffle, so no task receives a whole group.
    """
    window = Window.partitionBy(*group_cols).orderBy(F.desc(metric_col), tie_break_col)
    return df.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= top_n
    )
