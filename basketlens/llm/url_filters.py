"""Block and allow rules for web addresses, by host and path prefix.

A rule fits its host with all subdomains.  With the labels of a host reversed
(``www.example.net`` becomes ``net.example.www.``), that is a prefix, and a
prefix is an interval in sorted order: it starts at the rule's own key and ends
before the same key with its last dot raised to the next character.  Such
intervals nest or lie apart.  A sweep over hosts and interval ends in sorted
order therefore always knows the stack of open rules, and every host takes the
stack that its predecessor in the order has left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.session import materialize

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _CAPITALS, _SMALL)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """The labels of a host in reverse, each followed by a dot; empty for an empty host."""
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


def _interval_ends(rules: DataFrame) -> DataFrame:
    """(key, stack): the rules open from this key on, for the start and the end of every rule host's interval."""
    hosts = rules.groupBy("key").agg(F.array_sort(F.collect_set(F.struct("host", "path", "verdict"))).alias("own"))
    above = F.expr(r"transform(sequence(1, size(split(key, '[.]')) - 1), i -> concat(substring_index(key, '.', i), '.'))")
    nested = hosts.select("key", F.explode(above).alias("outer")).join(hosts.select(F.col("key").alias("outer"), "own"), "outer")
    stacks = nested.groupBy("key").agg(
        F.flatten(F.collect_list("own")).alias("stack"),
        F.flatten(F.collect_list(F.when(F.col("outer") != F.col("key"), F.col("own")))).alias("below"),
    )
    end = F.concat(F.expr("substring(key, 1, length(key) - 1)"), F.lit("/"))  # '/' follows '.'
    return stacks.select("key", "stack").union(stacks.select(end, "below"))


def _open_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """(key, stack) of every distinct host key in ``hosts``: a sorted sweep in ranges, each begun with what the last one left."""
    none = F.lit(None).cast(rules.schema["stack"].dataType)
    events = rules.select("key", F.lit(0).alias("kind"), "stack").union(hosts.select("key", F.lit(1), none))
    ranges = materialize(events.repartitionByRange("key", "kind").withColumn("part", F.spark_partition_id()))
    left = ranges.filter("kind = 0").groupBy("part").agg(F.max(F.struct("key", "stack")).alias("last"))
    parts = ranges.select("part").distinct().join(left, "part", "left")
    carried = parts.select(  # one row per range
        "part", F.last("last.stack", ignorenulls=True).over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)).alias("carried")
    )
    swept = F.last("stack", ignorenulls=True).over(Window.partitionBy("part").orderBy("key", "kind"))
    found = ranges.withColumn("swept", swept).filter("kind = 1").join(carried, "part")
    return found.select("key", F.coalesce("swept", "carried").alias("stack"))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has (host, path, verdict); a rule fits if the address lies on its
    host or a subdomain and its path starts with the rule's.  The longest rule
    wins, then the later in order of host, path and verdict; ``rule`` is its
    host and path.  Addresses without a rule, null ones and those without
    ``://`` get ``default``.  A rule with an empty host is ignored, a null path
    is empty.  All rows stay, repeated ones too; columns of ``pages`` named
    like one of the four new ones are replaced.

    The sweep sees each distinct host once.  Rules on one host are kept
    together, so their number per host must fit a row.
    """
    pages = pages.drop(*({"host", "path", "rule", "verdict"} - {url_col}))
    pages = pages.withColumn("host", url_host(F.col(url_col))).withColumn("path", url_path(F.col(url_col)))
    rules = rules.select(F.translate("host", _CAPITALS, _SMALL).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
    rules = rules.withColumn("key", host_key(F.col("host"))).filter("key <> ''")
    hosts = pages.select(host_key(F.col("host")).alias("key")).distinct()
    stacks = _open_rules(hosts, _interval_ends(rules)).withColumnRenamed("key", "_key")
    joined = pages.withColumn("_host", host_key(F.col("host"))).join(stacks, F.col("_host") == F.col("_key"), "left")
    fits = F.filter("stack", lambda r: F.startswith(F.col("path"), r["path"]))
    best = F.array_max(F.transform(fits, lambda r: F.struct((F.length(r["host"]) + F.length(r["path"])).alias("size"), r["host"].alias("host"), r["path"].alias("path"), r["verdict"].alias("verdict"))))
    return (
        joined.withColumn("_best", best)
        .withColumn("rule", F.concat("_best.host", "_best.path"))
        .withColumn("verdict", F.coalesce("_best.verdict", F.lit(default)))
        .drop("_key", "_host", "stack", "_best")
    )
