"""How visitors use the site: routes through its pages, bursts, broken pages and silences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostlens.functions import fields
from hostlens.operators import countries as country_ops
from hostlens.operators import timeline
from hostlens.operators.parse import parse_lines
from hostlens.operators.ranking import percent
from hostlens.sources.deliveries import latest_wanted

#: Replies that show a page as it is, sent or unchanged since the last visit.
WORKING = (200, 304)
NOT_FOUND = 404


def page_of(request: Column) -> Column:
    """The page of a request line, query text included: its second piece between
    single spaces; '' if there is none."""
    return F.split_part(request, F.lit(" "), F.lit(2))


def is_picture(page: Column) -> Column:
    """Whether a page is a picture, which browsers load together with the page that shows it."""
    return fields.ascii_lower(F.right(page, F.lit(4))) == ".gif"


def page_views(access_log: DataFrame, countries: DataFrame) -> DataFrame:
    """``file_id, line_no, country, host, page, second`` of each page, pictures left
    out, that a country's host asked for at a known instant."""
    rows = parse_lines(access_log.select("file_id", "line_no", "received_at", "value"))
    views = country_ops.with_country(rows, countries).select(
        "file_id", "line_no", "received_at", "country", "host",
        page_of(F.col("request")).alias("page"), timeline.utc_seconds(F.col("ts_text")).alias("second"),
    )
    wanted = F.expr("country is not null and second is not null and page <> ''") & ~is_picture(F.col("page"))
    return latest_wanted(views, wanted).drop("received_at")


def page_flow(views: DataFrame, max_gap_minutes: int = 30) -> DataFrame:
    """Which page a country's visitors open next after each page.

    A move leads from a view to the same host's next one, if at most
    ``max_gap_minutes`` pass. Opening a page again is a move too."""
    moves = timeline.followed(views, ["country", "host"], "second", ["file_id", "line_no"], "page", 60 * max_gap_minutes)
    by_host = moves.groupBy("country", F.col("page").alias("from_page"), F.col("next_page").alias("to_page"), "host").agg(F.count("*").alias("n"))
    flow = by_host.groupBy("country", "from_page", "to_page").agg(F.sum("n").alias("moves"), F.count("*").alias("hosts"))
    leaving = F.sum("moves").over(Window.partitionBy("country", "from_page"))  # a row per page opened next
    return flow.withColumn("pct", percent(F.col("moves"), leaving))


def request_bursts(requests: DataFrame, window_seconds: int = 60) -> DataFrame:
    """The most requests that each host sent within ``window_seconds``, and when the
    earliest such window starts; robots and runaway clients stand out."""
    timed = requests.select("host", timeline.utc_seconds(F.col("ts_text")).alias("second")).where("host <> '' and second is not null")
    peaks = timeline.busiest_windows(timed.groupBy("host", "second").agg(F.count("*").alias("n")), "host", window_seconds)
    return peaks.select("host", "requests", "peak_requests", F.timestamp_seconds("peak_second").alias("peak_start"))


def broken_pages(access_log: DataFrame) -> DataFrame:
    """Pages that answered "not found": how often, to how many hosts, and whether
    they have worked since.

    ``still_broken`` is NULL if no failure has a readable time. Hosts count for failures
    alone, so working requests carry none and come down to a row per page before they
    are shuffled."""
    failed_host = F.when(F.col("status") == NOT_FOUND, F.col("host")).alias("host")
    rows = parse_lines(access_log.select("file_id", "line_no", "received_at", "value")).select(
        "file_id", "line_no", "received_at", failed_host, "status",
        page_of(F.col("request")).alias("page"), timeline.utc_seconds(F.col("ts_text")).alias("second"),
    )
    asked = latest_wanted(rows, (F.col("page") != "") & F.col("status").isin(NOT_FOUND, *WORKING))
    failed = F.col("status") == NOT_FOUND
    by_host = asked.groupBy("page", "host").agg(
        F.count_if(failed).alias("failures"),
        F.max(F.when(failed, F.col("second"))).alias("failed_at"),
        F.max(F.when(~failed, F.col("second"))).alias("worked_at"),
    )
    pages = by_host.groupBy("page").agg(
        F.sum("failures").alias("failures"),
        F.count_if(F.expr("failures > 0 and host <> ''")).alias("hosts"),
        F.timestamp_seconds(F.max("failed_at")).alias("last_failure"),
        F.timestamp_seconds(F.max("worked_at")).alias("last_success"),
    )
    broken = F.when(F.col("last_failure").isNotNull(), F.coalesce(F.col("last_success") < F.col("last_failure"), F.lit(True)))
    return pages.where("failures > 0").withColumn("still_broken", broken)


def site_sections(tagged: DataFrame) -> DataFrame:
    """Requests, hosts and bytes of each folder of the site per country, subfolders
    included.

    Requests are counted per host and innermost folder first, and only those counts
    are added to the folders around it."""
    page = F.substring_index(page_of(F.col("request")), "?", 1)
    inner = F.left(page, F.length(page) - F.length(F.substring_index(page, "/", -1)))
    asked = tagged.select("country", "host", inner.alias("inner"), "bytes").where(F.startswith(page, F.lit("/")))
    by_host = asked.groupBy("country", "host", "inner").agg(F.count("*").alias("requests"), F.sum("bytes").alias("known_bytes"))
    around = F.explode(F.sequence(F.lit(1), F.size(F.split("inner", "/")) - 1))
    folders = by_host.withColumn("depth", around).withColumn("folder", F.expr("concat(substring_index(inner, '/', depth), '/')"))
    hosts = folders.groupBy("country", "folder", "host").agg(F.sum("requests").alias("requests"), F.sum("known_bytes").alias("known_bytes"))
    sections = hosts.groupBy("country", "folder").agg(
        F.sum("requests").alias("requests"), F.count("*").alias("unique_hosts"), F.coalesce(F.sum("known_bytes"), F.lit(0)).alias("known_bytes")
    )
    whole = sections.where("folder = '/'").select("country", F.col("requests").alias("all"))  # one row per country
    return sections.join(whole, "country").withColumn("pct", percent(F.col("requests"), F.col("all"))).drop("all")


def server_seconds(access_log: DataFrame, log_files: DataFrame) -> DataFrame:
    """``server, second, n``: lines per server and second of its own clock."""
    rows = parse_lines(access_log.select("file_id", "line_no", "received_at", "value"))
    timed = rows.select("file_id", "line_no", "received_at", timeline.local_seconds(F.col("ts_text")).alias("second"))
    # Picked in sorted order, which can go to disk; numbers alone would be held in hash tables with an entry per line.
    by_file = latest_wanted(timed, F.col("second").isNotNull()).groupBy("file_id", "second").agg(F.count("*").alias("n"))
    named = by_file.join(log_files.select("file_id", "server").where("server is not null"), "file_id")
    return named.groupBy("server", "second").agg(F.sum("n").alias("n"))


def silences(seconds: DataFrame, min_minutes: int = 60) -> DataFrame:
    """``server, silent_from, silent_until``: spans of at least ``min_minutes`` between
    two neighbouring times of a server."""
    long = timeline.gaps(seconds, "server").where(F.col("until") - F.col("since") >= 60 * min_minutes)
    return long.select("server", timeline.wall_clock(F.col("since")).alias("silent_from"), timeline.wall_clock(F.col("until")).alias("silent_until"))


def server_silences(seconds: DataFrame, min_minutes: int = 60) -> DataFrame:
    """Per server its lines, its silences, their total length and its longest gap."""
    size = F.col("until") - F.col("since")
    silent = size >= 60 * min_minutes
    longest = F.max(F.struct(size.alias("size"), (-F.col("since")).alias("earlier")))
    found = timeline.gaps(seconds, "server").groupBy("server").agg(
        F.count_if(silent).alias("silences"), F.coalesce(F.sum(F.when(silent, size)), F.lit(0)).alias("silent_seconds"), longest.alias("longest")
    )
    lines = seconds.groupBy("server").agg(F.sum("n").alias("lines"))
    since = -F.col("longest.earlier")
    return lines.join(found, "server", "left").select(
        "server",
        "lines",
        F.coalesce("silences", F.lit(0)).cast("bigint").alias("silences"),
        F.coalesce("silent_seconds", F.lit(0)).cast("bigint").alias("silent_seconds"),
        F.col("longest.size").alias("longest_seconds"),
        timeline.wall_clock(since).alias("longest_from"),
        timeline.wall_clock(since + F.col("longest.size")).alias("longest_until"),
    )
