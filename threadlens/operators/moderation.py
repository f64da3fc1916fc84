"""Comment edits, deletions and removals between two crawls, and how they relate to sentiment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.cluster import materialize
from threadlens.operators.comments import is_scorable, get_latest_fetches
from threadlens.operators.scoring import Model, score
from threadlens.operators.totals import subject_shares, totals_by

# The forum's placeholder bodies for comments deleted by their author or removed by a moderator.
DELETED_BODY = "[deleted]"
REMOVED_BODY = "[removed]"


def sentiment_by_moderation_status(
    comments: DataFrame, recrawls: DataFrame, model: Model
) -> DataFrame:
    """Compute sentiment shares of the first crawl's bodies, grouped by their status on recrawl.

    If comments that get deleted or removed are more hostile than the others, then a late crawl
    understates hostility. Only comments that were fetched again are scored.
    """
    columns = ("id", "body", "retrieved_on")
    latest_recrawls = get_latest_fetches(recrawls.select(*columns)).toDF(
        "id", "later_body", "later_on"
    )
    refetched = comments.select(*columns).join(
        materialize(latest_recrawls, "later-fetches"), "id"
    )
    later_body = F.col("later_body")
    status = (
        F.when(later_body == F.col("body"), "unchanged")
        .when(later_body.isNull() | (later_body == DELETED_BODY), "deleted")
        .when(later_body == REMOVED_BODY, "removed")
        .otherwise("edited")
    )
    with_status = (
        get_latest_fetches(refetched)
        .filter(is_scorable() & (F.col("later_on") > F.col("retrieved_on")))
        .select(status.alias("fate"), "body")
    )
    return subject_shares(
        totals_by(score(with_status, model), "fate"), "fate", "n_comments"
    )
