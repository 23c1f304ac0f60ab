"""Dashboard and reporting queries over the views and tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions import calendar as cal
from roadpulse.functions.calendar import parse_years
from roadpulse.plans.views import bottleneck_order


def delay_by_day_of_month(day_night: DataFrame) -> DataFrame:
    """Total delay by day of month and time class, months and years merged."""
    return (day_night.groupBy(F.dayofmonth("full_date").alias("day_of_month"), "time_class")
            .agg(F.sum("total_delay_veh_hours").alias("total_delay_veh_hours")))


def weekday_time_class_heatmap(day_night: DataFrame) -> DataFrame:
    """Sum of mean delay per vehicle by day name, one column per time class."""
    def s(tc):
        return F.sum(F.when(F.col("time_class") == tc, F.col("avg_delay_min_per_veh")))
    return (day_night.groupBy("day_name")
            .agg(s("DAYLIGHT").alias("daylight_delay"), s("NIGHT").alias("night_delay")))


def weekday_vs_weekend(day_night: DataFrame) -> DataFrame:
    """Sum of mean delay per vehicle by weekend flag and time class."""
    return (day_night.groupBy("is_weekend", "time_class")
            .agg(F.sum("avg_delay_min_per_veh").alias("delay_sum")))


def raw_rows_by_year(spark, raw: DataFrame, years) -> DataFrame:
    """Raw reading rows per requested year, 0 for a year without rows; ``all`` lists every year found."""
    wanted = parse_years(years)
    found = raw.select(F.year("sample_datetime").alias("year")).filter("year is not null")
    if wanted is not None:
        found = found.filter(F.col("year").isin(wanted))
    counts = found.groupBy("year").agg(F.count(F.lit(1)).alias("raw_rows"))
    if wanted is None:
        return counts
    listed = spark.createDataFrame([(y,) for y in wanted], "year int")
    return (listed.join(counts, "year", "left")
            .select("year", F.coalesce("raw_rows", F.lit(0)).cast("bigint").alias("raw_rows")))


def daily_rows_by_year(rollup: DataFrame) -> DataFrame:
    """Daily rollup rows per calendar year (19000101 counts as 1900), ascending."""
    return (rollup.groupBy(cal.year_of_key(F.col("date_key")).alias("year"))
            .agg(F.count(F.lit(1)).alias("daily_rows"))
            .orderBy("year"))


def table_row_counts(fact: DataFrame, rollup: DataFrame) -> DataFrame:
    """One row: fact rows and daily rollup rows.

    Both counts come from one aggregation over a tagged union, so no join of
    one-row frames is needed.
    """
    tagged = (fact.select(F.lit(1).alias("f"), F.lit(0).alias("r"))
              .unionByName(rollup.select(F.lit(0).alias("f"), F.lit(1).alias("r"))))
    return tagged.agg(F.coalesce(F.sum("f"), F.lit(0)).cast("bigint").alias("fact_rows"),
                      F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("daily_rows"))


def yearly_delay_trend(fact: DataFrame, baseline_year: int = 2019) -> DataFrame:
    """Fact rows and total delay per year, and both relative to ``baseline_year``.

    The baseline is picked with a window over the per-year rows (one per year).
    """
    yearly = (fact.groupBy(cal.year_of_key(F.col("date_key")).alias("year"))
              .agg(F.count(F.lit(1)).alias("fact_rows"),
                   F.sum("delay_veh_hours").alias("total_delay_veh_hours")))
    every = Window.partitionBy(F.lit(0))
    is_base = F.col("year") == baseline_year
    base_rows = F.max(F.when(is_base, F.col("fact_rows"))).over(every)
    base_delay = F.max(F.when(is_base, F.col("total_delay_veh_hours"))).over(every)
    return yearly.select(
        "year", "fact_rows", "total_delay_veh_hours",
        F.try_divide(F.col("fact_rows").cast("double"),
                     F.when(base_rows != 0, base_rows).cast("double")).alias("rows_vs_baseline"),
        F.try_divide(F.col("total_delay_veh_hours").cast("double"),
                     F.when(base_delay != 0, base_delay).cast("double")).alias("delay_vs_baseline"))


def top_n_bottlenecks(bottlenecks: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the bottleneck ranking, numbered from 1."""
    top = bottlenecks.orderBy(*bottleneck_order()).limit(n)
    w = Window.partitionBy(F.lit(0)).orderBy(*bottleneck_order())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "station_id", "year",
                      "station_name", "district_name", "days_observed", "sum_delay_veh_hours")


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """Up to ``n`` rows, in no promised order."""
    return df.limit(n)


def day_vs_night_for_period(day_night: DataFrame, start_date, end_date,
                            district: int | None = None) -> DataFrame:
    """The day-versus-night rows of a date range (inclusive) and optional district."""
    out = day_night.filter(F.col("full_date").between(F.lit(start_date), F.lit(end_date)))
    if district is not None:
        out = out.filter(F.col("district") == district)
    return out


def holiday_vs_weekday_baseline(holiday_rows: DataFrame) -> DataFrame:
    """Each holiday's delay against the mean of ordinary days on the same weekday,
    route, district and year."""
    keys = ["freeway_label", "district_name", "day_name", "year"]
    baseline = (holiday_rows.filter(F.col("day_class") == "NON_HOLIDAY")
                .groupBy(*keys)
                .agg((F.sum("total_delay_veh_hours").cast("double") / F.count("total_delay_veh_hours"))
                     .alias("baseline_delay_veh_hours")))
    holidays = holiday_rows.filter(F.col("day_class") == "HOLIDAY")
    base = F.col("baseline_delay_veh_hours")
    return (holidays.join(baseline, keys, "left")
            .select("full_date", "holiday_name", "freeway_label", "district_name",
                    "total_delay_veh_hours", "baseline_delay_veh_hours",
                    F.try_divide(F.col("total_delay_veh_hours").cast("double"),
                                 F.when(base != 0, base)).alias("delay_ratio")))


def delay_p95_by_freeway(rollup: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 95th-percentile daily station delay per route, district and year.

    ``percentile_approx`` keeps a bounded sketch per group, so a route with a
    third of all station-days still aggregates map-side in fixed memory.
    """
    from roadpulse.functions.labels import freeway_label
    r = (rollup.filter(F.col("district").between(1, 12)
                       & F.col("total_delay_veh_hours").isNotNull())
         .withColumn("year", cal.year_of_key(F.col("date_key"))))
    return (r.groupBy(freeway_label(F.col("freeway"), F.col("direction_of_travel"))
                      .alias("freeway_label"), "district", "year")
            .agg(F.count(F.lit(1)).alias("station_days"),
                 F.percentile_approx("total_delay_veh_hours", 0.95, accuracy)
                 .cast("decimal(14,3)").alias("p95_delay_veh_hours")))
