"""Filter web captures by lists of hosts and paths that change over time.

A list is a history: on a date an entry begins to block or to allow a host with
its subdomains, or a path below a host. Each state of an entry is valid until
its next change. A capture is judged by the states that held when it was
fetched; the most specific entry decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.shared import with_location


def validity(entries: DataFrame) -> DataFrame:
    """Turn dated changes (``pattern``, ``blocked``, ``since``) into intervals with an end, ``until``.

    Of several changes of a pattern at the same time, one that blocks counts.
    """
    changes = (entries.filter("pattern is not null and since is not null")
               .groupBy(F.lower("pattern").alias("pattern"), "since")
               .agg(F.max(F.coalesce("blocked", F.lit(False))).alias("blocked")))
    return changes.withColumn("until", F.lead("since").over(Window.partitionBy("pattern").orderBy("since")))


def list_keys(url: Column, depth: int) -> Column:
    """The list patterns that cover a URL: its host, all parent domains, and path beginnings of up to ``depth`` parts."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*+://(?:[^/?#@]*+@)?([^/?#:@]++)", 1))
    labels = F.split(host, r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."))
    path = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*+://[^/?#]++/([^?#]++)", 1))
    parts = F.filter(F.slice(F.split(path, "/"), F.lit(1), F.lit(depth)), lambda p: p != "")
    below = F.transform(F.when(F.size(parts) > 0, F.sequence(F.lit(1), F.size(parts))).otherwise(F.array().cast("array<int>")),
                        lambda n: F.concat(host, F.lit("/"), F.array_join(F.slice(parts, F.lit(1), n), "/")))
    return F.when(host != "", F.array_distinct(F.concat(parents, below)))


def judge(captures: DataFrame, entries: DataFrame, id_col: str = "page_id") -> DataFrame:
    """Judge every capture (``url``, ``fetched``) by the list as it stood at fetch time.

    Returns one row per capture: its id, ``url``, ``fetched``, ``rule`` (the
    deciding entry, null if none covers the URL) and ``blocked``.

    A capture without a readable URL or without a fetch time is not blocked.
    Repeated captures are judged one by one. An empty list blocks nothing. Other
    columns are not read.
    """
    states = validity(entries)
    depth = entries.agg(F.coalesce(F.max(F.size(F.split("pattern", "/")) - 1), F.lit(0)).alias("depth")).first()["depth"]
    rows = with_location(captures.select(F.col(id_col).alias("id"), "url", "fetched"), "location")
    keys = rows.select("location", "fetched", F.explode(list_keys(F.col("url"), depth)).alias("pattern"))
    active = (keys.join(states, "pattern").filter("since <= fetched and (until is null or fetched < until)")
              .groupBy("location").agg(F.max(F.struct(F.length("pattern").alias("size"), "pattern", "blocked")).alias("entry")))
    return (rows.join(active, "location", "left")
            .select(F.col("id").alias(id_col), "url", "fetched", F.col("entry.pattern").alias("rule"),
                    F.coalesce("entry.blocked", F.lit(False)).alias("blocked")))
