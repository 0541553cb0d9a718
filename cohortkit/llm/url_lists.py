"""Checking captured URLs against block lists as they stood when each page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Host and path of a URL. The scheme can be missing in a list entry.
_SCHEME, _REST = "[a-z][a-z0-9+.-]*://", r"(?:[^/?#@]*@)?([^/?#:]+)(?::\d*)?([^?#]*)"


def _host_and_folders(url: Column, pattern: str) -> tuple[Column, Column]:
    """The host in lower case without dots at its ends, and the parts of the path that are not empty."""
    host = F.btrim(F.lower(F.regexp_extract(url, pattern, 1)), F.lit("."))
    return host, F.array_remove(F.split(F.regexp_extract(url, pattern, 2), "/"), "")


def _joined(host: Column, folders: Column) -> Column:
    return F.array_join(F.concat(F.array(host), folders), "/")


def entry_key(pattern: Column) -> Column:
    """A list entry in the form in which URLs are looked up: ``http://Bad.Example./ads/`` is ``bad.example/ads``."""
    return _joined(*_host_and_folders(F.trim(pattern), rf"(?i)^(?:{_SCHEME})?{_REST}"))


def url_keys(url: Column) -> Column:
    """Every list entry that would cover a URL: each parent domain, alone and with each leading part of the path."""
    host, folders = _host_and_folders(url, rf"(?i)^{_SCHEME}{_REST}")
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    depths = F.sequence(F.lit(0), F.size(folders))
    return F.array_distinct(F.flatten(F.transform(domains, lambda d: F.transform(depths, lambda n: _joined(d, F.slice(folders, F.lit(1), n))))))


def list_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated entries (``pattern``, ``action``, ``dated``) into ``pattern``, ``since`` and ``until``.

    An ``add`` holds until the pattern's next entry; ``until`` is null if there is none. Of
    entries with one date a ``remove`` wins. Capitals of the host, a scheme and slashes or dots
    at the end make no difference. Entries with a null or without a host are left out.
    """
    known = entries.dropna(subset=["pattern", "action", "dated"]).withColumn("pattern", entry_key(F.col("pattern"))).where("pattern <> ''")
    daily = known.groupBy("pattern", "dated").agg(F.max(F.col("action") == "remove").alias("removed"))
    following = F.lead("dated").over(Window.partitionBy("pattern").orderBy("dated"))
    return daily.withColumn("until", following).where("not removed").select("pattern", F.col("dated").alias("since"), "until")


def check_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Tell for every capture (``url``, ``fetched_at``) whether a list entry was active at that time.

    Adds ``blocked``, ``pattern`` (the longest one that applied) and ``listed_since``, and
    replaces columns of these names. Each different URL and time is checked once. A capture
    whose URL or time is null, or whose URL has no host, is not blocked.
    """
    captures = captures.drop("blocked", "pattern", "listed_since")
    asked = captures.select("url", "fetched_at").dropna().distinct()
    keyed = asked.select("url", "fetched_at", F.explode(url_keys(F.col("url"))).alias("pattern"))
    active = (F.col("fetched_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    hits = (keyed.join(list_intervals(entries), "pattern").where(active)
            .groupBy("url", "fetched_at").agg(F.max_by(F.struct("pattern", "since"), F.struct(F.length("pattern"), "pattern")).alias("_hit")))
    return captures.join(hits, ["url", "fetched_at"], "left").select(
        *captures.columns, F.col("_hit").isNotNull().alias("blocked"), F.col("_hit.pattern").alias("pattern"), F.col("_hit.since").alias("listed_since"))
