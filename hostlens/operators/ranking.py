"""Busiest hosts and their shares of each country (questions B and C).

Ranks are by requests descending, ties by host name ascending in code-point
order, so every answer is deterministic.

Top-k per country is ``row_number() <= k`` over a window, which Spark plans as
a ``WindowGroupLimit``: each map task keeps only its own k best rows per
country before the shuffle, so a country with millions of hosts still sends
at most k rows per task. Country totals come from a separate aggregate rather
than a second window function, which would disable that limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostlens.functions import fields

DEFAULT_K = 9


def _check_k(k: int) -> None:
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")


def top_k(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank: str = "host_rank",
) -> DataFrame:
    """Rows ranked 1..k within each ``group`` by ``order`` (gap-free ranks)."""
    _check_k(k)
    window = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(window)).where(F.col(rank) <= k)


def top_hosts(host_counts: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Question B, second part: the k busiest hosts of each country."""
    ranked = top_k(host_counts, ["country"], [F.desc("requests"), F.asc("host")], k)
    return ranked.select("country", "host_rank", "host", "requests")


def top_host(host_counts: DataFrame) -> DataFrame:
    """The single busiest host of each country."""
    return top_hosts(host_counts, 1).select("country", "host", "requests")


def top_host_list(top: DataFrame) -> DataFrame:
    """Each country's top hosts as one list in rank order (at most k names)."""
    ordered = F.array_sort(F.collect_list(F.struct("host_rank", "host")))
    return top.groupBy("country").agg(ordered.getField("host").alias("hosts"))


def top_hosts_total(top: DataFrame) -> DataFrame:
    """Requests made by each country's top hosts together."""
    return top.groupBy("country").agg(F.sum("requests").cast("bigint").alias("top_requests"))


def percent(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` as an unrounded double, dividing first."""
    return F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)


def country_totals(host_counts: DataFrame) -> DataFrame:
    """``(country, total)``: requests per country that has any."""
    return host_counts.groupBy("country").agg(F.sum("requests").alias("total"))


def top_host_shares(top: DataFrame, totals: DataFrame) -> DataFrame:
    """Each top host's percentage of its country's requests."""
    return top.join(totals, "country").select(
        "country", "host_rank", "host", "requests", percent(F.col("requests"), F.col("total")).alias("pct")
    )


def remainder_share(top: DataFrame, totals: DataFrame) -> DataFrame:
    """Requests of all hosts outside the top k, and their percentage.

    Present for every country with requests, also when it is 0.
    """
    top_sum = top_hosts_total(top)
    rest = F.col("total") - F.col("top_requests")
    return totals.join(top_sum, "country").select(
        "country",
        rest.cast("bigint").alias("requests"),
        percent(rest, F.col("total")).alias("pct"),
    )


def remainder_name(countries: DataFrame) -> DataFrame:
    """``(country, host)`` with the remainder slice's name per country."""
    name = F.concat(F.lit("Remaining "), F.col("remainder_word"), F.lit(" Host Requests"))
    return countries.select("country", name.alias("host"))


def share_breakdown(host_counts: DataFrame, countries: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Question C: the top k hosts with their shares, plus one remainder
    slice (``host_rank`` k + 1) for all other hosts of the country."""
    top = top_hosts(host_counts, k)
    totals = country_totals(host_counts)
    shares = top_host_shares(top, totals)
    rest = remainder_share(top, totals).join(remainder_name(countries), "country").select(
        "country", F.lit(k + 1).alias("host_rank"), "host", "requests", "pct"
    )
    return shares.unionByName(rest)


def share_labels(breakdown: DataFrame) -> DataFrame:
    """Add the legend text ``<host> - <pct to 2 places> %``."""
    return breakdown.withColumn("label", fields.share_label(F.col("host"), F.col("pct")))


def share_order(breakdown: DataFrame) -> DataFrame:
    """Add the legend position: by requests descending, remainder last among
    equals. A country has at most k + 1 slices, so the window is tiny."""
    window = Window.partitionBy("country").orderBy(F.desc("requests"), F.asc("host_rank"))
    return breakdown.withColumn("position", F.row_number().over(window))


def top_hosts_by_day(tagged: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The k busiest hosts of each country on each day of month."""
    daily = (
        tagged.where(F.col("day_of_month").isNotNull())
        .groupBy("country", "day_of_month", "host")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    ranked = top_k(daily, ["country", "day_of_month"], [F.desc("requests"), F.asc("host")], k)
    return ranked.select("country", "day_of_month", "host_rank", "host", "requests")


def top_hosts_overall(requests: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The k busiest hosts of the whole log, any country or none.

    ``pct`` is against all requests; that total is a scalar subquery over the
    same per-host aggregate (its shuffle is reused), not a join.
    """
    _check_k(k)
    by_host = requests.groupBy("host").agg(F.count(F.lit(1)).alias("requests"))
    total = by_host.agg(F.sum("requests")).scalar()
    by_host = by_host.where(F.col("host") != F.lit(""))
    top = by_host.orderBy(F.desc("requests"), F.asc("host")).limit(k)
    window = Window.orderBy(F.desc("requests"), F.asc("host"))
    return top.select(
        F.row_number().over(window).alias("host_rank"),
        "host",
        "requests",
        percent(F.col("requests"), total).alias("pct"),
    )


def top_requests_by_country(tagged_with_request: DataFrame, k: int = 10) -> DataFrame:
    """The k most requested request lines within each country."""
    counts = (
        tagged_with_request.where(F.col("request") != F.lit(""))
        .groupBy("country", "request")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    ranked = top_k(counts, ["country"], [F.desc("requests"), F.asc("request")], k, rank="request_rank")
    return ranked.select("country", "request_rank", "request", "requests")


def request_path(request: Column) -> Column:
    """The path of a request line: its second space-separated word
    (``GET /a.html HTTP/1.0`` -> ``/a.html``), or the whole request text when
    it has no second word."""
    second = F.split_part(request, F.lit(" "), F.lit(2))
    return F.when(second != F.lit(""), second).otherwise(request)


def top_paths_by_host(tagged_with_request: DataFrame, k_hosts: int = DEFAULT_K, k_paths: int = 5) -> DataFrame:
    """The k_paths most requested paths of each country's k_hosts busiest
    hosts, with each path's share of its host's requests.

    Hosts are ranked as in :func:`top_hosts` (all their requests count);
    requests with an empty path count toward the host but are not ranked.
    The log is aggregated once to (country, host, path) counts with a
    map-side combine, so a hot host is spread over its distinct paths; host
    totals are derived from those counts, and the top hosts (at most k_hosts
    per country) join back to them, which adaptive execution broadcasts by
    their measured size. Both rankings keep only their k best rows per map
    task before the final shuffle.
    """
    _check_k(k_paths)
    paths = tagged_with_request.select("country", "host", request_path(F.col("request")).alias("path"))
    path_counts = paths.groupBy("country", "host", "path").agg(F.count(F.lit(1)).alias("requests"))
    host_totals = path_counts.groupBy("country", "host").agg(F.sum("requests").alias("host_requests"))
    top = top_k(host_totals, ["country"], [F.desc("host_requests"), F.asc("host")], k_hosts)
    ranked = top_k(
        path_counts.where(F.col("path") != F.lit("")).join(top, ["country", "host"]),
        ["country", "host"],
        [F.desc("requests"), F.asc("path")],
        k_paths,
        rank="path_rank",
    )
    return ranked.select(
        "country",
        "host_rank",
        "host",
        "host_requests",
        "path_rank",
        "path",
        "requests",
        percent(F.col("requests"), F.col("host_requests")).alias("pct"),
    )


def running_rank(
    df: DataFrame,
    group: str,
    order: Sequence[Column],
    measure: str,
    rank: str = "rank",
    running: str = "running",
) -> DataFrame:
    """Rank every row within ``group`` and add the running sum of ``measure``.

    Unlike a window over the whole group, this never puts one group in one
    task, so a country with a huge number of hosts still spreads over the
    cluster:

    1. range-partition the rows by ``(group, order)``; every partition then
       holds a sorted, bounded slice and a group may span several partitions;
    2. rank and sum within each (partition, group) slice;
    3. add the counts and sums of the earlier slices of the same group. There
       is at most one such carried-over group per partition, so that offset
       table has at most as many rows as there are partitions.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = (
        df.repartitionByRange(parts, F.col(group), *order)
        .withColumn("_part", F.spark_partition_id())
    )
    slice_window = Window.partitionBy("_part", group).orderBy(*order)
    local = keyed.withColumn("_rank", F.row_number().over(slice_window)).withColumn(
        "_sum", F.sum(measure).over(slice_window.rowsBetween(Window.unboundedPreceding, 0))
    )
    slices = local.groupBy("_part", group).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(measure).alias("_m")
    )
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        slices.select(
            "_part",
            group,
            F.sum("_n").over(before).alias("_n0"),
            F.sum("_m").over(before).alias("_m0"),
        ).where(F.col("_n0").isNotNull())
    )
    joined = local.join(offsets, ["_part", group], "left")
    return joined.withColumn(rank, (F.col("_rank") + F.coalesce("_n0", F.lit(0))).cast("int")).withColumn(
        running, F.col("_sum") + F.coalesce("_m0", F.lit(0))
    ).drop("_part", "_rank", "_sum", "_n0", "_m0")


def host_share_of_country(host_counts: DataFrame) -> DataFrame:
    """Every host's rank, share and running share of its country."""
    totals = country_totals(host_counts)
    ranked = running_rank(
        host_counts, "country", [F.desc("requests"), F.asc("host")], "requests",
        rank="host_rank", running="_cum",
    )
    return ranked.join(totals, "country").select(
        "country",
        "host_rank",
        "host",
        "requests",
        percent(F.col("requests"), F.col("total")).alias("pct"),
        percent(F.col("_cum"), F.col("total")).alias("cum_pct"),
    )
