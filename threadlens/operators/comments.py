"""Filter comments for scoring and deduplicate them to the latest fetch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sarcasm and quotation markers. Comments containing them don't reflect the author's own opinion.
SARCASM_MARKER = "/s"
QUOTE_MARKER = "&gt"

# Placeholder username shared by all deleted accounts.
DELETED_AUTHOR = "[deleted]"

WORKING_COLUMNS = (
    "id",
    "body",
    "author",
    "author_flair_text",
    "created_utc",
    "score",
    "link_id",
    "parent_id",
)


def is_scorable() -> Column:
    """Check that `body` is non-null and has no sarcasm or quote marker. Never evaluates to null."""
    body = F.col("body")
    return (
        body.isNotNull() & ~body.contains(SARCASM_MARKER) & ~body.contains(QUOTE_MARKER)
    )


def has_known_author() -> Column:
    return F.col("author") != DELETED_AUTHOR


def strip_type_prefix(column: str) -> Column:
    """Strip the three-character type prefix from an id, e.g. `t3_5abcde` becomes `5abcde`."""
    return F.substring(column, 4, 10)


def select_working_columns(comments: DataFrame, *extra: str) -> DataFrame:
    """Select `WORKING_COLUMNS` plus `extra`, stripping type prefixes from thread and parent ids."""
    return comments.select(*WORKING_COLUMNS, *extra).withColumns(
        {name: strip_type_prefix(name) for name in ("link_id", "parent_id")}
    )


def prepare_comments(comments: DataFrame, *extra: str) -> DataFrame:
    """Filter to scorable comments and select the working columns. Duplicates are preserved."""
    return select_working_columns(comments.filter(is_scorable()), *extra)


def get_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Deduplicate by `id`, keeping the row with the latest `retrieved_on`.

    Uses an aggregation rather than a window so duplicates are reduced map-side before the shuffle.
    """
    values = F.struct(*[name for name in fetches.columns if name != "id"])
    latest = fetches.groupBy("id").agg(F.max_by(values, "retrieved_on").alias("latest"))
    return latest.select("id", "latest.*")
