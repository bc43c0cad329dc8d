"""URL filtering by rules, and by trust and distrust spread over the host graph.

Rules for a host and path decide first. Pages without a rule are judged by
their host: trust flows from hosts whose pages the rules allow along their
links, distrust from hosts whose pages the rules block against the links, as
personalised PageRank over the host graph. A host that gathers more distrust
than trust, and enough of it, is blocked.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.config import cut_lineage

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# A link attribute's value, with or without quotes.
LINK = r"""(?i)\b(?:href|src)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))"""
# What a link to another host starts with.
ABSOLUTE = r"(?i)^\s*(?:https?:)?//([^/?#\s]+)"


class Rule(NamedTuple):
    """``verdict`` (allow or block) for ``host``, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def _lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def host_of(url: Column) -> Column:
    """The part after the first ``://``, A-Z in lower case; empty for null or where there is none."""
    return F.coalesce(_lower(F.regexp_extract(url, URL, 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """The part between the host and ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def _ruling(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct (length, rule, verdict), or null."""
    fits = [
        F.when(
            ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
            F.struct(
                F.lit(len(r.host + r.path)).alias("length"), F.lit(r.host + r.path).alias("rule"),
                F.lit(r.verdict).alias("verdict"),
            ),
        )
        for r in rules
    ]
    none = F.lit(None).cast("struct<length:int,rule:string,verdict:string>")
    return F.greatest(none, none, *fits)


def host_edges(pages: DataFrame, host_col: str = "host", html_col: str = "html") -> DataFrame:
    """Links between hosts, ``from``, ``to`` and their number ``n``. Relative links stay on the host."""
    found = F.regexp_extract_all(F.col(html_col), F.lit(LINK), F.lit(0))
    target = F.regexp_replace(F.col("link"), r"""(?i)^(?:href|src)\s*=\s*["']?""", "")
    linked = _lower(F.regexp_extract(target, ABSOLUTE, 1))
    return (
        pages.where(F.col(host_col) != "").select(F.col(host_col).alias("from"), F.explode(found).alias("link"))
        .select("from", F.when(linked != "", linked).otherwise(F.col("from")).alias("to"))
        .groupBy("from", "to").agg(F.count("*").alias("n"))
    )


def spread_trust(
    edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """``host``, ``trust`` and ``distrust`` after propagation over ``edges``.

    ``seeds`` has a row per host with its own shares ``trusted`` and ``blocked``
    (0 to 1). Trust follows the links, split by their numbers; distrust goes
    against them. A host without links in a direction keeps its own mass.
    Rounds end when no score moves by more than ``tolerance``; damping bounds
    their number.
    """
    sent = edges.groupBy(F.col("from").alias("host")).agg(F.sum("n").alias("sent"))
    received = edges.groupBy(F.col("to").alias("host")).agg(F.sum("n").alias("received"))
    hosts = cut_lineage(
        seeds.join(sent, "host", "full").join(received, "host", "full").select(
            "host", F.coalesce("trusted", F.lit(0.0)).alias("trusted"),
            F.coalesce("blocked", F.lit(0.0)).alias("blocked"), "sent", "received",
        ), "urls",
    )
    state = hosts.select("*", F.col("trusted").alias("trust"), F.col("blocked").alias("distrust"))
    moved = None
    while moved is None or moved > tolerance:
        ahead = edges.join(state, edges["from"] == state["host"]).select(
            F.col("to").alias("host"), (F.col("trust") * F.col("n") / F.col("sent")).alias("t"),
            F.lit(0.0).alias("d"))
        back = edges.join(state, edges["to"] == state["host"]).select(
            F.col("from").alias("host"), F.lit(0.0).alias("t"),
            (F.col("distrust") * F.col("n") / F.col("received")).alias("d"))
        kept = state.select(
            "host", F.when(F.col("sent").isNull(), F.col("trust")).otherwise(0.0).alias("t"),
            F.when(F.col("received").isNull(), F.col("distrust")).otherwise(0.0).alias("d"))
        flows = ahead.union(back).union(kept).groupBy("host").agg(F.sum("t").alias("t"), F.sum("d").alias("d"))
        state = cut_lineage(
            state.withColumnsRenamed({"trust": "old_trust", "distrust": "old_distrust"}).join(flows, "host")
            .select(
                *hosts.columns, "old_trust", "old_distrust",
                ((1 - damping) * F.col("trusted") + damping * F.col("t")).alias("trust"),
                ((1 - damping) * F.col("blocked") + damping * F.col("d")).alias("distrust"),
            ), "urls",
        )
        change = F.greatest(F.abs(F.expr("trust - old_trust")), F.abs(F.expr("distrust - old_distrust")))
        moved = state.agg(F.max(change)).first()[0] or 0.0
        state = state.drop("old_trust", "old_distrust")
    return state.select("host", "trust", "distrust")


def judge(
    pages: DataFrame,
    rules: Sequence[Rule],
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_distrust: float = 0.5,
) -> DataFrame:
    """``id_col``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) per row of ``pages``.

    ``rule`` is the longest that fits, or null; then the host's scores decide.
    A host's own seeds are the shares of its pages that rules allow and block.
    Null URLs and those without ``://`` have an empty host and path and are
    allowed unless a rule fits.
    """
    host, path = host_of(F.col(url_col)), path_of(F.col(url_col))
    named = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    judged = named.withColumn("_r", _ruling(F.col("host"), F.col("path"), rules)).select(
        id_col, "host", "path", F.col("_r.rule").alias("rule"), F.col("_r.verdict").alias("ruled")
    )
    share = lambda verdict: F.avg(F.when(F.col("ruled") == verdict, 1.0).otherwise(0.0))
    seeds = judged.where("host != ''").groupBy("host").agg(
        share("allow").alias("trusted"), share("block").alias("blocked")
    )
    edges = cut_lineage(host_edges(pages.select(host.alias("host"), F.col(html_col).alias("html"))), "urls")
    blocked = spread_trust(edges, seeds).where(
        (F.col("distrust") >= min_distrust) & (F.col("distrust") > F.col("trust"))
    )
    return judged.join(blocked.select("host", F.lit("block").alias("by_host")), "host", "left").select(
        id_col, "host", "path", "rule", F.coalesce("ruled", "by_host", F.lit("allow")).alias("verdict")
    )
