"""Block lists of URLs as they stood when a page was fetched.

A list changes over time: entries are added and removed. Each addition is valid
until the entry's next change, and a capture is judged by the entries that were
valid at its fetch time, so an old crawl isn't judged by today's list.

An entry is a domain (``example.com``, with its subdomains) or a domain and
leading path folders (``example.com/ads/``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOST = "^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"
FOLDERS = "^[^:]+://[^/?#]+(/(?:[^/?#]*/)*)"
PARTS = 64


def validity(entries: DataFrame) -> DataFrame:
    """Intervals (pattern, since, until) in which entries were on the list.

    ``entries`` has ``pattern``, ``listed`` (true: added, false: removed) and
    ``changed_at``. ``until`` is null while an entry stands. Of changes at one
    instant a removal counts; rows with a null are ignored, repeated rows and
    repeated additions change nothing.
    """
    changes = entries.dropna(subset=["pattern", "listed", "changed_at"]).groupBy(F.lower("pattern").alias("pattern"), "changed_at").agg(F.min("listed").alias("listed"))
    later = F.lead("changed_at").over(Window.partitionBy("pattern").orderBy("changed_at"))
    return changes.withColumn("until", later).where("listed").select("pattern", F.col("changed_at").alias("since"), "until")


def judge_captures(captures: DataFrame, entries: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """``captures`` as the column ``capture``, with ``blocked``, ``blocked_by`` and ``blocked_since``.

    The longest pattern that was valid at the fetch time is reported. Captures
    without a host or a fetch time are not blocked; repeated rows all stay.

    The list is joined to the distinct site folders, not to the captures, and each
    capture then looks into its folder's intervals. Captures of one folder are dealt
    over ``PARTS`` parts by URL and time, and each part that occurs gets a copy of
    the intervals, so that a site with a third of all captures is spread over tasks.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col("capture")[url], F.lit("")), HOST, 1))
    folders = F.regexp_extract(F.coalesce(F.col("capture")[url], F.lit("")), FOLDERS, 1)
    at = F.col("capture")[fetched_at]
    rows = captures.select(F.struct("*").alias("capture")).withColumns({
        "site": F.concat(host, F.when(folders == "", "/").otherwise(F.lower(folders))),
        "part": F.pmod(F.xxhash64(F.col("capture")[url], at), F.lit(PARTS)),
    })

    labels, parts = F.split(F.substring_index("site", "/", 1), "\\."), F.split("site", "/")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    inside = F.filter(F.sequence(F.lit(1), F.size(parts) - 1), lambda i: i > 1)
    paths = F.transform(inside, lambda i: F.concat(F.array_join(F.slice(parts, 2, i - 1), "/"), F.lit("/")))
    below = F.flatten(F.transform(domains, lambda d: F.transform(paths, lambda p: F.concat(d, F.lit("/"), p))))
    parts_found = rows.select("site", "part").where("site <> '/'").distinct()
    sites = parts_found.select("site").distinct()
    listed = (
        sites.withColumn("pattern", F.explode(F.array_distinct(F.concat(domains, below))))
        .join(validity(entries), "pattern")
        .groupBy("site").agg(F.collect_list(F.struct(F.length("pattern").alias("size"), "since", "until", "pattern")).alias("entries"))
    )
    valid = F.filter("entries", lambda e: (e["since"] <= at) & (e["until"].isNull() | (at < e["until"])))
    judged = rows.join(parts_found.join(listed, "site"), ["site", "part"], "left").withColumn("entry", F.array_max(valid))
    return judged.select("capture", F.col("entry").isNotNull().alias("blocked"), F.col("entry.pattern").alias("blocked_by"), F.col("entry.since").alias("blocked_since"))
