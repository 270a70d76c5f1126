"""Who comes back: cohorts of new visitors, two periods compared, and scores of returning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostlens.operators import countries as country_ops
from hostlens.operators import timeline
from hostlens.operators.ranking import DEFAULT_K, percent, running_rank, top_k

VISITOR = ["country", "host"]


def dated_hosts(tagged: DataFrame) -> DataFrame:
    """``country, host, date, requests`` of each date on which a country's host sent requests."""
    date = timeline.log_date(timeline.local_seconds(F.col("ts_text")))
    dated = tagged.select(*VISITOR, date.alias("date")).where("date is not null")
    return dated.groupBy(*VISITOR, "date").agg(F.count("*").alias("requests"))


def visitor_cohorts(tagged: DataFrame) -> DataFrame:
    """Of each country's hosts first seen on a date, how many visit again each number
    of days later.

    A host's dates are gathered in one set, which no number of requests makes longer
    than the log has days. All hosts of a cohort are there on day 0, so the cohort's
    largest count is its size."""
    dates = tagged.select(*VISITOR, timeline.log_date(timeline.local_seconds(F.col("ts_text"))).alias("date"))
    hosts = dates.where("date is not null").groupBy(*VISITOR).agg(F.collect_set("date").alias("dates"))
    seen = hosts.select("country", F.array_min("dates").alias("cohort_date"), F.explode("dates").alias("date"))
    active = seen.groupBy("country", "cohort_date", F.date_diff("date", "cohort_date").alias("day_number")).agg(F.count("*").alias("active_hosts"))
    size = F.max("active_hosts").over(Window.partitionBy("country", "cohort_date"))
    return active.withColumn("hosts", size).select(
        "country", "cohort_date", "day_number", "hosts", "active_hosts", percent(F.col("active_hosts"), F.col("hosts")).alias("pct")
    )


def compared_hosts(before: DataFrame, after: DataFrame) -> DataFrame:
    """``country, host, requests_before, requests_after, status`` of each host in
    either period, from the requests per host of both.

    ``status`` is ``returned``, ``lost`` or ``new``."""
    both = before.withColumnRenamed("requests", "requests_before").join(after.withColumnRenamed("requests", "requests_after"), VISITOR, "full_outer")
    status = F.when(F.col("requests_after").isNull(), "lost").when(F.col("requests_before").isNull(), "new").otherwise("returned")
    return both.withColumn("status", status).fillna(0, ["requests_before", "requests_after"])


def retention_summary(hosts: DataFrame, countries: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """One row per country: hosts before and after, how many returned, were lost or
    are new, and the ``k`` lost hosts with most requests."""

    def having(*status: str) -> Column:
        return F.count_if(F.col("status").isin(*status))

    counts = hosts.groupBy("country").agg(
        having("returned", "lost").alias("hosts_before"),
        having("returned", "new").alias("hosts_after"),
        having("returned").alias("returned"),
        having("lost").alias("lost"),
        having("new").alias("new"),
        F.sum(F.when(F.col("status") == "lost", F.col("requests_before")).otherwise(0)).alias("lost_requests"),
    )
    ranked = top_k(hosts.where("status = 'lost'"), ["country"], [F.desc("requests_before"), F.asc("host")], k)
    lost = ranked.groupBy("country").agg(F.array_sort(F.collect_list(F.struct("host_rank", "host")))["host"].alias("top_lost"))
    zeros = ["hosts_before", "hosts_after", "returned", "lost", "new", "lost_requests"]
    rows = countries.select("country").join(counts, "country", "left").join(lost, "country", "left").fillna(0, zeros)
    return rows.select(
        "country", *zeros[:5], percent(F.col("returned"), F.col("hosts_before")).alias("returned_pct"), "lost_requests",
        F.coalesce("top_lost", F.array().cast("array<string>")).alias("top_lost"),
    )


#: Days that a visit counts for, with the column that counts the hosts.
SPANS = {"day_hosts": 1, "week_hosts": 7, "month_hosts": 30}


def visit_days(requests: DataFrame, countries: DataFrame) -> DataFrame:
    """``country, host, date`` of every date with a request; country and host are
    NULL for the requests of no country."""
    date = timeline.log_date(timeline.local_seconds(F.col("ts_text")))
    rows = country_ops.with_country(requests.select("host", date.alias("date")).where("date is not null"), countries)
    return rows.select("country", F.when(F.col("country").isNotNull(), F.col("host")).alias("host"), "date").distinct()


def active_visitors(days: DataFrame, countries: DataFrame) -> DataFrame:
    """Distinct hosts of each country per date, in the 7 and in the 30 days up to it,
    for every date in ``days`` (see :func:`visit_days`).

    A host enters a count on the date of a visit and leaves it when the visit is too
    old, unless it comes again first. Entries and exits per date are added up from the
    log's start, so no visit is copied to the dates it counts for."""
    again = F.lead("date").over(Window.partitionBy(*VISITOR).orderBy("date"))
    visits = days.where("country is not null").withColumn("again", again)
    moves = [F.struct("date", *(F.lit(1).alias(c) for c in SPANS))]
    for name, span in SPANS.items():
        out = F.least(F.date_add("date", span), "again").alias("date")
        moves.append(F.struct(out, *(F.lit(-1 if c == name else 0).alias(c) for c in SPANS)))
    changes = visits.select("country", F.inline(F.array(*moves)))
    names = [F.lit(r.country) for r in countries.select("country").collect()]  # one row per country
    axis = days.select("date").distinct().select(F.explode(F.array(*names)).alias("country"), "date", F.lit(True).alias("shown"))
    changes = changes.unionByName(axis, allowMissingColumns=True).groupBy("country", "date").agg(
        F.max("shown").alias("shown"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in SPANS)
    )
    upto = Window.partitionBy("country").orderBy("date")  # a row per date
    counts = changes.select("country", "date", "shown", *(F.sum(c).over(upto).alias(c) for c in SPANS)).where("shown")
    return counts.select("country", F.col("date").alias("log_date"), *SPANS, percent(F.col("day_hosts"), F.col("month_hosts")).alias("day_pct"))


def return_after_errors(tagged: DataFrame, after: DataFrame, countries: DataFrame) -> DataFrame:
    """Whether hosts that met errors came back less often than equally busy ones that met none.

    ``after`` holds the requests per host of the next period. Hosts are equally busy
    if their requests lie between the same powers of two; hosts with errors that
    have no such peer in their country are left out."""
    hosts = tagged.groupBy(*VISITOR).agg(F.count("*").alias("requests"), F.coalesce(F.max(F.col("status").between(400, 599)), F.lit(False)).alias("met"))
    known = hosts.join(after.select(*VISITOR, F.lit(1).alias("came")), VISITOR, "left").fillna(0, ["came"])
    levels = known.groupBy("country", F.length(F.bin("requests")).alias("level")).agg(
        F.count_if("met").alias("hosts"),
        F.count_if(F.col("met") & (F.col("came") == 1)).alias("returned"),
        F.avg(F.when(~F.col("met"), F.col("came"))).alias("usual"),
    )
    compared = levels.where("usual is not null").groupBy("country").agg(
        F.sum("hosts").alias("hosts"), F.sum("returned").alias("returned"), F.sum(F.col("hosts") * F.col("usual")).alias("expected")
    )
    rows = countries.select("country").join(compared, "country", "left").fillna(0, ["hosts", "returned", "expected"])
    return rows.select("*", *(percent(F.col(c), F.col("hosts")).alias(f"{c}_pct") for c in ("returned", "expected")))


# --- scores of returning ------------------------------------------------------------

#: Weight of the wider group's rate in a narrower group's, as if of so many hosts.
PRIOR_HOSTS = 8
#: Groups of hosts by their habits, from wide to narrow.
LEVELS = (["recency"], ["recency", "constancy"], ["recency", "constancy", "volume"])


def _habits(days: DataFrame, until: Column) -> DataFrame:
    """How each host visited up to the date ``until``, in few steps: how long ago it was
    last there, on how many dates, and how many requests it sent."""
    seen = days.where(F.col("date") <= until).groupBy(*VISITOR).agg(
        F.date_diff(until, F.max("date")).alias("away"), F.count("*").alias("dates"), F.sum("requests").alias("requests")
    )

    def doubling(name: str) -> Column:
        return F.floor(F.log2(F.col(name) + 0.5)).cast("int")

    return seen.select(*VISITOR, F.floor(F.log2(F.col("away") + 1.0)).cast("int").alias("recency"), doubling("dates").alias("constancy"), doubling("requests").alias("volume"))


def return_scores(days: DataFrame, horizon_days: int = 7) -> DataFrame:
    """``country, host, score``: each host's chance of visiting again in the
    ``horizon_days`` after the log, from ``days`` (see :func:`dated_hosts`).

    Hosts are grouped by their habits as of ``horizon_days`` before the log's end, and
    a group's score is the share of it that came back after. A narrow group leans
    on the wider one around it. The rates come from whole counts, so the same log
    always gives the same scores."""
    last = days.agg(F.max("date")).scalar()
    cut = F.date_sub(last, horizon_days)
    back = days.where(F.col("date") > cut).select(*VISITOR).distinct().withColumn("back", F.lit(1))
    known = _habits(days, cut).join(back, VISITOR, "left").fillna(0, ["back"])
    scored, wider = _habits(days, last), F.coalesce(known.agg(F.avg("back")).scalar(), F.lit(0.5))
    for level in LEVELS:
        rates = known.groupBy(*level).agg(F.sum("back").alias("came"), F.count("*").alias("all"))  # a row per group of habits
        scored = scored.join(rates, level, "left").withColumn(
            "score", (F.coalesce("came", F.lit(0)) + PRIOR_HOSTS * wider) / (F.coalesce("all", F.lit(0)) + PRIOR_HOSTS)
        ).drop("came", "all")
        wider = F.col("score")
    return scored.select(*VISITOR, "score")


def scored_hosts(days: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """``country, host, requests, score, returned`` of each host of the first period.

    ``before`` and ``after`` hold the requests per host of both periods; scores come
    from ``days`` of the first alone. A host without any dated request scores 0."""
    came = after.select(*VISITOR, F.lit(True).alias("returned"))
    rows = before.join(return_scores(days), VISITOR, "left").join(came, VISITOR, "left")
    return rows.select(*VISITOR, "requests", F.coalesce("score", F.lit(0.0)).alias("score"), F.coalesce("returned", F.lit(False)).alias("returned"))


def share_in_order(hosts: DataFrame, measure: str) -> DataFrame:
    """One row, ``share``: of all pairs of a returned and a not returned host, the part
    in which the returned one has the higher ``measure``; ties count half.

    No pair is made: hosts are counted per value, and running sums over the values,
    which no single task gathers, tell how many hosts lie below each. NULL without pairs."""
    values = hosts.groupBy(measure).agg(F.count_if("returned").alias("came"), F.count_if(~F.col("returned")).alias("stayed"))
    ranked = running_rank(values.withColumn("all", F.lit(1)), "all", [F.col(measure)], "stayed")
    below = F.col("running") - F.col("stayed") / 2
    return ranked.agg(F.try_divide(F.sum(F.col("came") * below), F.sum("came").cast("double") * F.sum("stayed")).alias("share"))
