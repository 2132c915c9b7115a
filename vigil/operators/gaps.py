"""Days on which a file that is due daily did not arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def find_gaps(files: DataFrame, arrived: DataFrame, last_day: Column) -> DataFrame:
    """Unbroken runs of missing days: ``file_id, missing_from, missing_to, days, still_missing``.

    ``files``: ``file_id, created_at``; ``arrived``: ``file_id, run_date``.  The day before a file is first due and the
    day after last_day stand for arrivals, so every gap lies between two neighbouring days.
    """
    due = files.groupBy("file_id").agg(F.to_date(F.min("created_at")).alias("first_day")).where(F.col("first_day") <= last_day)
    ends = F.explode(F.array(F.date_sub("first_day", 1), F.date_add(last_day, 1)))
    inside = F.col("run_date").between(F.col("first_day"), last_day)
    days = due.join(arrived, "file_id").where(inside).select("file_id", "run_date").union(due.select("file_id", ends)).distinct()
    before = F.lag("run_date").over(Window.partitionBy("file_id").orderBy("run_date"))
    gaps = days.withColumn("before", before).where(F.datediff("run_date", "before") > 1)
    return gaps.select(
        "file_id",
        F.date_add("before", 1).alias("missing_from"),
        F.date_sub("run_date", 1).alias("missing_to"),
        (F.datediff("run_date", "before") - 1).alias("days"),
        (F.col("run_date") > last_day).alias("still_missing"),
    )
