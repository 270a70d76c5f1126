"""Traffic profiles of each country: by hour, day, status, size and month.

Every profile first counts raw requests into small cells with a map-side
combined aggregate and then works on those cells, so the raw rows are
shuffled once at most and hot hosts or countries never gather in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlens.functions import fields
from hostlens.operators.ranking import country_totals, percent, top_k


def _counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("requests"))


def _profile(tagged: DataFrame, unit: str, first: Column, last: Column) -> DataFrame:
    """Requests per country and ``unit``, a two-digit number, from ``first`` to
    ``last`` (0 where none). A country's few counts travel in one map, so the
    log is read once for the countries and their counts."""
    cell = F.when(F.col(unit).isNotNull(), F.struct(unit, "requests"))
    return (
        _counts(tagged, "country", unit)
        .groupBy("country")
        .agg(F.map_from_entries(F.collect_list(cell)).alias("_counts"))
        .withColumn(unit, F.explode(F.sequence(first, last)))
        .select("country", unit, F.coalesce(F.try_element_at("_counts", unit), F.lit(0).cast("bigint")).alias("requests"))
    )


def country_hour_profile(tagged: DataFrame) -> DataFrame:
    """Requests per hour of day for each country with requests, all 24 hours
    listed (0 where none); rows with a NULL hour are left out."""
    return _profile(tagged, "hour_of_day", F.lit(0), F.lit(23))


def country_day_profile(tagged: DataFrame, days: DataFrame) -> DataFrame:
    """Requests per day of month for each country with requests, over the
    whole log's day range (0 where none)."""
    return _profile(tagged, "day_of_month", days.select("min_day").scalar(), days.select("max_day").scalar())


def peak_hour_by_country(tagged: DataFrame) -> DataFrame:
    """The busiest hour, 0 to 23, of each country (ties to the smaller hour), its
    requests and their share of the country's requests."""
    hourly = _counts(tagged, "country", "hour_of_day")
    totals = country_totals(hourly)
    peak = top_k(hourly.where(F.col("hour_of_day").between(0, 23)), ["country"], [F.desc("requests"), F.asc("hour_of_day")], 1, rank="_r")
    return peak.join(totals, "country").select(
        "country", "hour_of_day", "requests", percent(F.col("requests"), F.col("total")).alias("pct")
    )


def status_by_country(tagged: DataFrame) -> DataFrame:
    """Requests per status code within each country (NULL is its own code),
    with each code's share of the country."""
    by_status = _counts(tagged, "country", "status")
    totals = country_totals(by_status)
    return by_status.join(totals, "country").select(
        "country", "status", "requests", percent(F.col("requests"), F.col("total")).alias("pct")
    )


def bytes_by_country(tagged: DataFrame, countries: DataFrame) -> DataFrame:
    """Reply volume per country: requests, replies with a known size, their
    total (64-bit), largest and mean; one row per country of the map."""
    stats = tagged.groupBy("country").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("bytes").alias("sized_requests"),
        F.sum(F.col("bytes").cast("bigint")).alias("total_bytes"),
        F.max("bytes").alias("max_bytes"),
    )
    return countries.select("country").join(stats, "country", "left").select(
        "country",
        F.coalesce(F.col("requests"), F.lit(0)).cast("bigint").alias("requests"),
        F.coalesce(F.col("sized_requests"), F.lit(0)).cast("bigint").alias("sized_requests"),
        "total_bytes",
        "max_bytes",
        F.try_divide(F.col("total_bytes").cast("double"), F.col("sized_requests").cast("double")).alias(
            "avg_bytes"
        ),
    )


def country_day_hour_rollup(tagged: DataFrame) -> DataFrame:
    """Counts per (country, day, hour) cell with subtotals per (country, day),
    per country and overall; ``level`` names each row's grain.

    Raw rows are first counted into cells; the rollup then runs over the
    cells, so the rollup's row expansion never touches raw data. The overall
    row comes from a global aggregate, which yields 0 on empty input.
    """
    cells = _counts(tagged, "country", "day_of_month", "hour_of_day")
    rolled = cells.rollup("country", "day_of_month", "hour_of_day").agg(
        F.sum("requests").cast("bigint").alias("requests"), F.grouping_id().alias("_g")
    )
    level = (
        F.when(F.col("_g") == 0, "cell").when(F.col("_g") == 1, "day").when(F.col("_g") == 3, "country")
    )
    parts = rolled.where(F.col("_g") != 7).select(
        level.alias("level"), "country", "day_of_month", "hour_of_day", "requests"
    )
    overall = cells.agg(F.coalesce(F.sum("requests"), F.lit(0)).cast("bigint").alias("requests")).select(
        F.lit("all").alias("level"),
        F.lit(None).cast("string").alias("country"),
        F.lit(None).cast("int").alias("day_of_month"),
        F.lit(None).cast("int").alias("hour_of_day"),
        "requests",
    )
    return parts.unionByName(overall)


def host_active_days(tagged: DataFrame) -> DataFrame:
    """How steadily each country host visits: requests, distinct active days,
    distinct (day, hour) cells, first and last day.

    Raw rows are counted into (host, day, hour) cells first; a host has at
    most a few thousand such cells, so the distinct counts per host are cheap
    and a hot host is never gathered whole.
    """
    cells = _counts(tagged, "country", "host", "day_of_month", "hour_of_day")
    both = F.col("day_of_month").isNotNull() & F.col("hour_of_day").isNotNull()
    return cells.groupBy("country", "host").agg(
        F.sum("requests").cast("bigint").alias("requests"),
        F.count_distinct("day_of_month").alias("active_days"),
        F.count_if(both).cast("bigint").alias("active_hours"),
        F.min("day_of_month").alias("first_day"),
        F.max("day_of_month").alias("last_day"),
    )


def requests_by_country_month(tagged_with_ts: DataFrame) -> DataFrame:
    """Requests per country and calendar month as written in the time text,
    so months that fold onto one day axis can be told apart."""
    ts = F.col("ts_text")
    keyed = tagged_with_ts.select(
        "country", fields.year_of(ts).alias("year"), fields.month_text(ts).alias("month")
    )
    return _counts(keyed, "country", "year", "month")


def country_weekday_profile(dated: DataFrame) -> DataFrame:
    """Requests per country per day of the week on real calendar dates
    (``dated`` carries a ``date`` column), with how many distinct dates of
    that weekday the country was active and the mean per such date.
    ``iso_weekday`` runs from 1 (Monday) to 7 (Sunday)."""
    keyed = dated.select(
        "country",
        (F.weekday("date") + F.lit(1)).alias("iso_weekday"),
        F.date_format("date", "E").alias("weekday"),
        "date",
    )
    per_date = keyed.groupBy("country", "iso_weekday", "weekday", "date").agg(F.count(F.lit(1)).alias("n"))
    return per_date.groupBy("country", "iso_weekday", "weekday").agg(
        F.sum("n").cast("bigint").alias("requests"),
        F.count(F.lit(1)).alias("dates"),
        (F.sum("n") / F.count(F.lit(1))).alias("requests_per_date"),
    )


def error_rate_by_host(tagged: DataFrame) -> DataFrame:
    """Per country host: requests, client errors (status 400-499), server
    errors (500-599) and the error share in percent."""
    status = F.col("status")
    return tagged.groupBy("country", "host").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(status.between(400, 499)).cast("bigint").alias("client_errors"),
        F.count_if(status.between(500, 599)).cast("bigint").alias("server_errors"),
    ).withColumn(
        "error_pct", percent(F.col("client_errors") + F.col("server_errors"), F.col("requests"))
    )
