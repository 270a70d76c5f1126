"""Hour-by-day activity of the busiest hosts (question D).

The grid's day axis is the whole log's day range, shared by all countries.
That range is a one-row aggregate used as a scalar subquery, and the axes are
generated with ``explode(sequence(...))`` on the few (country, host) rows
that need a grid, so a grid is at most 24 x (days) rows per host and no
cross join is planned. Counting is an ordinary map-side-combined aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlens.operators import ranking


def day_range(requests: DataFrame) -> DataFrame:
    """One row ``(min_day, max_day)`` over every request of the log; both
    NULL when no request has a day."""
    return requests.agg(
        F.min("day_of_month").alias("min_day"), F.max("day_of_month").alias("max_day")
    )


def top_host_requests(tagged: DataFrame, busiest: DataFrame) -> DataFrame:
    """All requests of each country's busiest host, tagged with the country.

    ``busiest`` has one row per country, so the semi-join's build side is as
    small as the country map.
    """
    return tagged.join(busiest.select("country", "host"), ["country", "host"], "left_semi")


def activity_counts(visits: DataFrame) -> DataFrame:
    """Requests per (country, host, day, hour); non-empty cells only.

    Requests with a NULL day or hour are left out here (they still count in
    every total).
    """
    return (
        visits.where(F.col("day_of_month").isNotNull() & F.col("hour_of_day").isNotNull())
        .groupBy("country", "host", "day_of_month", "hour_of_day")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def with_grid_axes(hosts: DataFrame, days: DataFrame) -> DataFrame:
    """Every (day, hour) cell for each row of ``hosts``.

    Days run from ``min_day`` to ``max_day`` of the one-row ``days`` table
    (NULL bounds give no cells), hours from 0 to 23.
    """
    lo = days.select("min_day").scalar()
    hi = days.select("max_day").scalar()
    return hosts.withColumn("day_of_month", F.explode(F.sequence(lo, hi))).withColumn(
        "hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23)))
    )


def fill_grid(cells: DataFrame, counts: DataFrame, key: list[str]) -> DataFrame:
    """Counts per cell, 0 where ``counts`` has none."""
    joined = cells.join(counts.select(*key, "requests"), key, "left")
    return joined.withColumn("requests", F.coalesce(F.col("requests"), F.lit(0)).cast("bigint"))


def activity_grid(tagged: DataFrame, host_counts: DataFrame, days: DataFrame) -> DataFrame:
    """Question D: hour-by-day counts of each country's busiest host over the
    whole log's day range, zeros included."""
    busiest = ranking.top_host(host_counts)
    counts = activity_counts(top_host_requests(tagged, busiest))
    cells = with_grid_axes(busiest.select("country", "host"), days)
    key = ["country", "host", "day_of_month", "hour_of_day"]
    return fill_grid(cells, counts, key).select(*key, "requests")


def activity_grids_top_hosts(
    tagged: DataFrame, host_counts: DataFrame, days: DataFrame, k: int = ranking.DEFAULT_K
) -> DataFrame:
    """Hour-by-day grids for each of the k busiest hosts of every country."""
    top = ranking.top_hosts(host_counts, k).select("country", "host_rank", "host")
    counts = activity_counts(top_host_requests(tagged, top))
    cells = with_grid_axes(top, days)
    key = ["country", "host", "day_of_month", "hour_of_day"]
    return fill_grid(cells, counts, key).select(
        "country", "host_rank", "host", "day_of_month", "hour_of_day", "requests"
    )


def cell_grid(cells: DataFrame, hosts: DataFrame, days: DataFrame) -> DataFrame:
    """Zero-filled hour-by-day grids of the given ``(country, host, ...)``
    rows from counted activity cells ``(country, host, day, hour,
    requests)``; extra columns of ``hosts`` (such as a rank) are kept."""
    key = ["country", "host", "day_of_month", "hour_of_day"]
    mine = cells.join(hosts.select("country", "host"), ["country", "host"], "left_semi").where(
        F.col("day_of_month").isNotNull() & F.col("hour_of_day").isNotNull()
    )
    counted = mine.groupBy(*key).agg(F.sum("requests").alias("requests"))
    return fill_grid(with_grid_axes(hosts, days), counted, key)


def activity_matrix(grid: DataFrame, days: DataFrame) -> DataFrame:
    """The grid laid out as a heat map: one row per hour, hour 23 first
    (``row_index`` 0), with the counts of every day in ascending order.

    A row gathers at most one value per day of the month axis, so the list is
    bounded by the number of days.
    """
    first_day = days.select("min_day").scalar()
    cells = F.array_sort(F.collect_list(F.struct("day_of_month", "requests")))
    return (
        grid.groupBy("country", "host", "hour_of_day")
        .agg(cells.getField("requests").alias("day_counts"))
        .select(
            "country",
            "host",
            (F.lit(23) - F.col("hour_of_day")).cast("int").alias("row_index"),
            F.col("hour_of_day").cast("int").alias("hour_of_day"),
            first_day.cast("int").alias("first_day"),
            "day_counts",
        )
    )
