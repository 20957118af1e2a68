"""Filter captured URLs by the block-list entries that were active when each was fetched.

A list is a log of dated changes: a rule is added, changed or removed. Each change holds
until the next one of its rule, which turns the log into validity intervals. Captures look
up their host, its parent domains and the leading folders of their path by equality, and
keep the entries whose interval holds the time of the fetch. No capture is compared with
rules it cannot match, and a host with a third of all captures is split like any hot join key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jigger.session import save_table

_URL = r"(?i)^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]/?#]*\]|[^/?#:]+)(?::[0-9]*)?([^?#]*)"


def url_keys(url: str = "url") -> Column:
    """What a URL can be listed under: its host, parent domains of two labels at least, and host with leading folders, the root first."""
    host = F.regexp_replace(F.lower(F.regexp_extract(url, _URL, 1)), r"\.$", "")
    labels, folders = F.split(host, r"\."), F.split(F.regexp_extract(url, _URL, 2), "/")
    domains = F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    # The last part of a path is a page, not a folder.
    deepest = F.size(folders) - 1
    paths = F.transform(F.sequence(F.lit(1), F.greatest(deepest, F.lit(1))), lambda i: F.concat(
        host, F.array_join(F.slice(folders, 1, i), "/"), F.lit("/")))
    return F.when(host != "", F.array_distinct(F.concat(domains, paths)))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """(rule, action, category, valid_from, valid_to) from (rule, action, category, changed_at).

    Actions are ``block``, ``allow`` and ``remove``. Each change holds from its time up to
    the next change of its rule (``valid_to``, NULL: still valid). Of changes at the same
    time the greatest (action, category) wins. Rows with a NULL rule, action or time are
    left out.
    """
    rule = F.lower(F.trim("rule"))
    rule = F.when(rule.contains("/"), F.concat(F.lower(F.substring_index(F.trim("rule"), "/", 1)),
                                               F.expr("substr(trim(rule), instr(trim(rule), '/'))"))).otherwise(rule)
    logged = (changes.where("rule is not null and action is not null and changed_at is not null")
              .withColumn("rule", rule).groupBy("rule", "changed_at")
              .agg(F.max(F.struct("action", "category")).alias("last")))
    later = F.lead("changed_at").over(Window.partitionBy("rule").orderBy("changed_at"))
    return (logged.withColumn("valid_to", later).where("last.action != 'remove'")
            .select("rule", "last.action", "last.category", F.col("changed_at").alias("valid_from"), "valid_to"))


def filter_urls(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``captures`` (with url and fetched_at) plus ``blocked``, ``rule`` and ``category``.

    The longest rule active at the time of the fetch decides; ``rule`` is NULL when none
    was. A rule names a host with all its subdomains, or one host and folders ending in
    ``/`` (``example.com/`` is all of that host alone). IPv6 hosts stand in brackets. NULL or malformed URLs and captures without a time match nothing and pass.
    Repeated captures are decided alike, one row each; existing columns of the three
    names are replaced.
    """
    intervals = save_table(validity_intervals(changes), "url-filters")
    kept = [c for c in captures.columns if c not in ("blocked", "rule", "category")]
    asked = captures.select("url", "fetched_at").where("url is not null and fetched_at is not null").distinct()
    active = (F.col("fetched_at") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    best = F.max(F.struct(F.length("rule").alias("length"), "rule", "action", "category"))
    decided = save_table(asked.withColumn("rule", F.explode(url_keys())).join(intervals, "rule").where(active)
                         .groupBy("url", "fetched_at").agg(best.alias("rule")), "url-filters")
    # The decision is held in a column that is replaced, so that no other column of the captures can clash.
    return captures.select(*kept).join(decided, ["url", "fetched_at"], "left").select(
        *kept, F.coalesce(F.col("rule.action") == "block", F.lit(False)).alias("blocked"),
        F.col("rule.rule").alias("rule"), F.col("rule.category").alias("category"))
