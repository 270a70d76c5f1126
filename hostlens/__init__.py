"""hostlens: web access-log analytics on Spark.

Reads delivered access-log lines, keeps each line's latest delivery, parses
Common Log Format fields, groups hosts into countries by host suffix and
answers: how many requests per country, how many distinct hosts, which hosts
are busiest and what share they send, and when the busiest hosts are active
by hour and day. Every report is a lazy DataFrame built from Spark's own
functions, so it runs the same on a laptop and on a cluster.
"""

__version__ = "0.1.0"
