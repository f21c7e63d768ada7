"""Classify URLs using rules, host allow/block lists and propagation over the host link graph.

Hosts with allowed URLs seed trust, which propagates along links as personalised PageRank. Hosts
with blocked URLs seed distrust, which propagates backwards to the hosts that link to them. A URL
that matches no rule inherits its host's verdict. Only DataFrame expressions and joins are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.tables import store
from fleetcast.operators.joins import join_lookup
from fleetcast.workspace import temporary_folder

# Captures an anchor's absolute or protocol-relative href, starting at "//".
_LINK_PATTERN = (
    r"""(?i)<a(?=\s)[^<>]*?\shref\s*+=\s*+["']?\s*+(?:https?:)?(//[^\s"'<>]+)"""
)


class Rule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class PropagationSettings:
    """Parameters for trust and distrust propagation, and the threshold for blocking a host."""

    damping: float = 0.85
    steps: int = 20
    benefit_of_doubt: float = 0.01
    """Baseline trust for every host, regardless of links; a seed has up to 1."""
    threshold: float = 0.5
    """A host is blocked if distrust exceeds this fraction of its total score."""


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    propagation: PropagationSettings = PropagationSettings(),
    listed: DataFrame | None = None,
) -> DataFrame:
    """Classify each row of ``pages`` (page_id, url, html); other columns are ignored.

    Returns page_id, host, path, rule, verdict, and the host's trust and distrust. The longest
    matching rule applies, and block wins ties. A null URL, or one without ``://``, has an empty
    host and path and is allowed, as is a host unreachable from any seed. Null HTML has no links.
    Duplicate rows get the same verdict. Rules are inlined in the query plan, which scales to a few
    hundred of them.

    ``listed`` (host, verdict) is a host allow/block list of any size. Each entry acts as a rule
    with an empty path. Entries with a null or empty host or a null verdict are ignored.
    """
    hosts = rank_hosts(pages, rules, propagation, listed).withColumnRenamed(
        "verdict", "of_host"
    )
    urls = _apply_rules(pages.select("page_id", *split_url(F.col("url"))), rules)
    return _apply_list_overrides(
        join_lookup(urls, hosts, "host", spread_by="page_id")
    ).select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", "of_host", F.lit("allow")).alias("verdict"),
        *(F.coalesce(name, F.lit(0.0)).alias(name) for name in ("trust", "distrust")),
    )


def split_url(url: Column) -> tuple[Column, Column]:
    """Extract ``host`` (ASCII-lowercased) and ``path`` (without query string or fragment)."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return F.translate(host, ascii_uppercase, ascii_lowercase).alias(
        "host"
    ), path.alias("path")


def rank_hosts(
    pages: DataFrame,
    rules: Sequence[Rule],
    propagation: PropagationSettings = PropagationSettings(),
    listed: DataFrame | None = None,
) -> DataFrame:
    """Compute and materialize the trust, distrust and verdict of each host reachable from a seed.

    A host's seed scores are the allowed and blocked fractions of its rule-matched URLs, whether
    fetched or only linked to. Links within a host are ignored, and duplicate links count once.
    Each host also gets its longest matching ``entry`` in ``listed`` and its verdict, ``listed_as``.
    """
    source_host, _ = split_url(F.col("url"))
    links = F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(_LINK_PATTERN))
    link_urls = F.transform(links, lambda target: F.concat(F.lit(":"), target))
    all_urls = F.array_append(link_urls, pages.url)
    urls = pages.select(source_host.alias("origin"), F.explode(all_urls).alias("url"))
    classified = _apply_rules(urls.select("origin", *split_url(F.col("url"))), rules)
    group_cols = ["host", "rule", "verdict"]

    with temporary_folder(pages.sparkSession, "hosts") as tmp_dir:
        pairs = store(
            classified.groupBy("origin", *group_cols).count(), tmp_dir
        ).filter("host != ''")
        external_links = pairs.filter("origin != '' AND origin != host").select(
            "origin", "host"
        )
        edges = _transition_weights(external_links.distinct(), tmp_dir)
        entries = _match_list_entries(pairs.select("host").distinct(), listed, tmp_dir)
        counts = pairs.groupBy(group_cols).agg(F.sum("count").alias("urls"))
        deltas = [
            store(
                _seed_scores(
                    _apply_list_overrides(counts.join(entries, "host", "left"))
                ),
                tmp_dir,
            )
        ]
        while len(deltas) <= propagation.steps and not deltas[-1].isEmpty():
            mass_sum = F.sum(F.col("mass") * F.col("share") * propagation.damping)
            contribs = (
                edges.join(deltas[-1], ["kind", "host"])
                .groupBy("kind", "to")
                .agg(mass_sum)
            )
            deltas.append(store(contribs.toDF("kind", "host", "mass"), tmp_dir))

        score_sums = [
            F.sum(F.when(F.col("kind") == kind, F.col("mass")).otherwise(0.0)).alias(
                kind
            )
            for kind in ("trust", "distrust")
        ]
        hosts = reduce(DataFrame.unionByName, deltas).groupBy("host").agg(*score_sums)
        distrust_ratio = hosts.distrust / (
            hosts.distrust + hosts.trust + propagation.benefit_of_doubt
        )
        verdict = F.when(distrust_ratio > propagation.threshold, "block").otherwise(
            "allow"
        )
        return store(hosts.withColumn("verdict", verdict).join(entries, "host", "left"))


def _apply_rules(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the longest matching ``rule`` and its ``verdict`` for each host and path."""
    if unknown := {rule.verdict for rule in rules} - {"allow", "block"}:
        raise ValueError(f"a rule must allow or block, not {sorted(unknown)}")
    dotted_host = F.concat(F.lit("."), "host")
    match_exprs = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r), reverse=True)
    ]
    best_match = F.coalesce(*match_exprs, F.lit(None).cast("array<string>"))
    return urls.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def _match_list_entries(
    hosts: DataFrame, listed: DataFrame | None, tmp_dir: str
) -> DataFrame:
    """Return the longest matching ``entry`` and ``listed_as`` for each listed host or subdomain."""
    if listed is None:
        null_string = F.lit(None).cast("string")
        return hosts.withColumns(
            {"entry": null_string, "listed_as": null_string}
        ).filter(F.lit(False))
    entry = F.translate("host", ascii_uppercase, ascii_lowercase).alias("entry")
    error = F.raise_error(
        F.concat(F.lit("a listed host must allow or block, not "), "verdict")
    )
    verdict = F.when(
        F.col("verdict").isin("allow", "block"), F.col("verdict")
    ).otherwise(error)
    valid_entries = listed.filter("host != '' AND verdict IS NOT NULL")
    entries = store(
        valid_entries.groupBy(entry).agg(F.max(verdict).alias("listed_as")), tmp_dir
    )

    max_depth = entries.agg(F.max(F.size(F.split("entry", r"\.")))).first()[0] or 1
    depths = F.sequence(
        F.lit(1), F.least(F.size(F.split("host", r"\.")), F.lit(max_depth))
    )
    by_depth = hosts.select("host", F.explode(depths).alias("depth"))
    suffixes = store(
        by_depth.selectExpr("host", "substring_index(host, '.', -depth) entry"), tmp_dir
    )
    matches = join_lookup(suffixes, entries, "entry", spread_by="host").dropna(
        subset="listed_as"
    )
    longest_match = [
        F.max_by(name, F.length("entry")).alias(name) for name in entries.columns
    ]
    return store(matches.groupBy("host").agg(*longest_match), tmp_dir)


def _apply_list_overrides(urls: DataFrame) -> DataFrame:
    """Override a URL's ``rule`` with its host's list ``entry`` if the entry is longer."""

    def build_sort_key(rule_col: str, verdict_col: str) -> Column:
        fields = {
            "length": F.length(rule_col),
            "verdict": F.col(verdict_col),
            "rule": F.col(rule_col),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    best_match = F.greatest(
        build_sort_key("rule", "verdict"), build_sort_key("entry", "listed_as")
    )
    return urls.withColumns({"rule": best_match.rule, "verdict": best_match.verdict})


def _seed_scores(url_counts: DataFrame) -> DataFrame:
    def fraction(verdict: str) -> Column:
        return F.sum(F.when(F.col("verdict") == verdict, F.col("urls"))) / F.sum("urls")

    per_host = url_counts.dropna(subset="verdict").groupBy("host")
    scores = per_host.agg(
        fraction("allow").alias("trust"), fraction("block").alias("distrust")
    )
    return scores.unpivot("host", ["trust", "distrust"], "kind", "mass").filter(
        "mass > 0"
    )


def _transition_weights(links: DataFrame, tmp_dir: str) -> DataFrame:
    """Build trust and distrust edges (``host``, ``to``) with weight ``share`` = 1 / out-degree."""
    forward_edges = links.select(F.lit("trust"), "origin", "host")
    reverse_edges = links.select(F.lit("distrust"), "host", "origin")
    edges = forward_edges.union(reverse_edges).toDF("kind", "host", "to")
    weights = store(
        edges.groupBy("kind", "host").agg((1 / F.count("*")).alias("share")), tmp_dir
    )
    return store(edges.join(weights, ["kind", "host"]), tmp_dir)
