"""Who owned each customer location when, from the owner changes that arrived in the queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.pages import CARRIED, PAGE, PAGE_ROWS, row_numbers, with_pages, with_rows_before
from tessera.plans.queue import APPLIED, classify_change_outcomes, queue_lines
from tessera.sources.tables import Tables


def location_owner_history(outcomes: DataFrame, acct_location: DataFrame, most_rows: int = PAGE_ROWS) -> DataFrame:
    """One row per location and period of ownership, with the times it began and ended.

    Period 1 is the owner in ``acct_location``, since a time unknown.  Of
    several changes of a location that arrived at once, the last by file and
    line counts.  The placeholder that a reset sets first never owns a period.
    ``most_rows`` changes of one location are sorted in one task at most.
    """
    changes = (outcomes.where(F.col("outcome") == APPLIED).groupBy("location_id", "arrived_at")
               .agg(F.max_by("owner_id", F.struct("file_name", "line_no")).alias("owner_id")))
    first = acct_location.select("location_id", F.lit(None).cast("timestamp").alias("arrived_at"), "owner_id")
    order = ["arrived_at"]
    paged, large = with_pages(first.unionByName(changes), "location_id", "arrived_at", most_rows)
    near = Window.partitionBy("location_id", PAGE).orderBy(*order)
    before = with_rows_before(paged, "location_id", order, large, 1).withColumn("_before", F.lag(F.struct("owner_id")).over(near))
    starts = before.where(~F.col(CARRIED) & (F.col("_before").isNull() | ~F.col("owner_id").eqNullSafe(F.col("_before.owner_id"))))
    periods = (row_numbers(starts.select("location_id", PAGE, *order, "owner_id"), "location_id", order, large, "period")
               .withColumn("valid_to", F.lead("arrived_at").over(near)))
    if large is not None:
        later = Window.partitionBy("location_id").orderBy(PAGE).rowsBetween(1, Window.unboundedFollowing)
        following = (starts.join(large, "location_id", "left_semi").groupBy("location_id", PAGE).agg(F.min("arrived_at").alias("_first"))
                     .select("location_id", PAGE, F.min("_first").over(later).alias("_next")))
        periods = periods.join(following, ["location_id", PAGE], "left").withColumn("valid_to", F.coalesce("valid_to", "_next"))
    return periods.select("location_id", "period", "owner_id", F.col("arrived_at").alias("valid_from"), "valid_to")


def location_owner_history_at(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return location_owner_history(classify_change_outcomes(queue_lines(t.inbox_line), t.acct_location, t.crm_user), t.acct_location)
