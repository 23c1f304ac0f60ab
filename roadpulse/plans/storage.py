"""File layout of the stored tables.

Loads write what a batch brings, so a day's rows end up in many files. This job
puts each day and district together; a query that filters on both then skips
most files by their column statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.plans.load import PARTITIONS, StoredWarehouse


def cluster(wh: StoredWarehouse, table: str, parts: list | None = None) -> None:
    """Rewrite a table, or some of its partitions, ordered by day and district.

    Rows of one day and district go to one file. Readers see the old files until
    the new ones are complete.
    """
    rows = wh.read(table, parts, every_copy=True)
    day = F.col("date_key") if "date_key" in rows.columns else F.to_date("sample_datetime")
    order = [F.col(PARTITIONS[table]), day, F.col("district")]
    wh.replace_as_ordered(table, rows.repartitionByRange(*order).sortWithinPartitions(*order))


def files_per_day_and_district(wh: StoredWarehouse) -> DataFrame:
    """Fact rows of every date and district, and how many files hold them."""
    return wh.read("fact", with_file=True).groupBy("date_key", "district").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.countDistinct("file").alias("files"))
