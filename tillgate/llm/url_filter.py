"""Block pages by URL rules, propagating blocks to aliases found through redirects and canonical links.

Pages are scanned once and reduced to their own URL and their target URLs, so no HTML is shuffled. These links
form a graph in which each connected component is a set of aliases.
"""

import html
import re
from collections.abc import Iterable
from contextlib import suppress
from urllib.parse import urljoin

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    explode_outer,
    expr,
    greatest,
    isnull,
    least,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from tillgate.llm.udfs import map_values
from tillgate.plans.components import connected_components
from tillgate.plans.joins import lookup_join
from tillgate.plans.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Comments and scripts are matched but not captured, so any tags inside them are skipped.
_HEAD_TAGS_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta|base)\s[^<>]*+)>)"
_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])([\w-]++)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*))"""
)
_REFRESH_TARGET_PATTERN = re.compile(
    r"""\s*[\d.]*\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]+)""", re.IGNORECASE
)


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Convert a short list like ``[("block", "example.com/ads/")]`` to a table of ``action``, ``host`` and ``path``."""
    rule_col = explode(lit([list(rule) for rule in rules]).cast("array<array<string>>"))
    exprs = (
        "rule[0] AS action",
        "substring_index(rule[1], '/', 1) AS host",
        "regexp_substr(rule[1], '/.*') AS path",
    )
    return (
        spark.range(1, numPartitions=1)
        .select(rule_col.alias("rule"))
        .selectExpr(*exprs)
    )


def _ascii_lower(text: Column | str) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _normalize_url(url: Column | str) -> Column:
    """Normalize a URL to its host (lowercased), path and query, or an empty string if it has none of them."""
    host, path, query = (
        regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    return concat_ws("", _ascii_lower(host), path, query)


def _with_host_and_path(df: DataFrame) -> DataFrame:
    host, path = (
        regexp_extract("address", "([^/?]*)([^?]*)", group) for group in (1, 2)
    )
    return df.withColumns({"host": host, "path": path})


def extract_alias_urls(url: str, tags: Iterable[str]) -> list[str]:
    """Return the absolute URLs of a page's canonical links and meta refresh redirects, skipping malformed ones."""
    base_href, references = None, []
    for tag in tags:
        attrs = {
            name.lower(): html.unescape("".join(groups))
            for name, *groups in reversed(_ATTRIBUTE_PATTERN.findall(tag))
        }
        tag_name = tag[:4].lower()
        if tag_name == "base":
            base_href = base_href or attrs.get("href")
        elif tag_name == "link" and "canonical" in attrs.get("rel", "").lower().split():
            references.append(attrs.get("href", ""))
        elif tag_name == "meta" and attrs.get("http-equiv", "").lower() == "refresh":
            refresh_match = _REFRESH_TARGET_PATTERN.match(attrs.get("content", ""))
            references.append(refresh_match[1] if refresh_match else "")
    targets = []
    for reference in filter(None, map(str.strip, references)):
        with suppress(ValueError):
            targets.append(urljoin(urljoin(url, base_href or ""), reference))
    return targets


def _build_alias_edges(parsed: DataFrame, redirects: DataFrame | None) -> DataFrame:
    targets = map_values(
        struct("url", "tags"),
        lambda: lambda page: extract_alias_urls(**page),
        "array<string>",
    )
    page_targets = parsed.filter("address != '' AND size(tags) > 0").select(
        "url", targets.alias("targets")
    )
    edges = page_targets.select("url", explode_outer("targets").alias("target"))
    if redirects is not None:
        edges = edges.unionByName(redirects.select("url", "target"))
    vertices = _normalize_url("url"), _normalize_url("target")
    return edges.select(
        greatest(*vertices).alias("node"), least(*vertices).alias("parent")
    ).filter("parent != ''")


def _match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-priority ``rule`` and its ``action`` for each address that matches a rule.

    Each address is joined on its parent domains, then on its path prefixes at the lengths used by each domain's
    rules. Both are equi-joins, so this scales to any number of pages and rules per host.
    """
    rules = materialize(
        rules.filter(col("action").isin(ALLOW, BLOCK) & (col("host") != ""))
        .groupBy(
            _ascii_lower("host").alias("domain"),
            coalesce("path", lit("")).alias("prefix"),
        )
        .agg(F.max(col("action") == ALLOW).alias("allows"))
    )
    prefix_lengths = rules.groupBy("domain").agg(
        collect_set(length("prefix")).alias("lengths")
    )
    max_depth = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = array_distinct(
        array(
            *[substring_index("host", ".", -depth) for depth in range(1, max_depth + 1)]
        )
    )
    by_domain = _with_host_and_path(addresses).withColumn("domain", explode(domains))
    prefixes = explode(expr("transform(lengths, n -> left(path, n))"))
    by_prefix = lookup_join(by_domain, prefix_lengths, "domain", "inner").withColumn(
        "prefix", prefixes
    )
    rule = concat("domain", "prefix")
    return (
        lookup_join(by_prefix, rules, ["domain", "prefix"], "inner")
        .groupBy("address")
        .agg(F.max(struct(length(rule), "allows", rule.alias("rule"))).alias("best"))
        .select(
            "address",
            "best.rule",
            when(col("best.allows"), ALLOW).otherwise(BLOCK).alias("action"),
        )
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias``.

    ``pages`` has ``page_id``, ``url`` and ``html``. ``rules`` has ``action``, ``host`` and ``path``, and may be of
    any size. ``redirects`` holds a crawler's HTTP redirects as ``url`` and ``target``.

    A rule matches its host and all subdomains by path prefix. The longest match takes precedence, and allow wins
    ties. A page with no matching rule is blocked if any of its aliases is, whether or not the alias was crawled;
    ``blocked_alias`` is then the lexicographically smallest such address. A page's own allow rule overrides a block
    on an alias but does not propagate to other pages. Scheme and fragment are ignored when comparing aliases.

    A URL that is null or lacks ``://`` has an empty host and path, has no aliases, and is allowed. Null HTML yields
    no links. Rules without a host or a known action are ignored, and a null path matches every path. Duplicate rows
    and null ids are preserved. Other columns are ignored, and empty ``pages`` produces empty output.
    """
    tags = F.filter(
        regexp_extract_all("html", lit(_HEAD_TAGS_PATTERN), 1),
        lambda tag: tag.rlike("(?i)^base|canonical|refresh"),
    )
    parsed = materialize(
        pages.select(
            "page_id", "url", _normalize_url("url").alias("address"), tags.alias("tags")
        )
    )
    components = connected_components(_build_alias_edges(parsed, redirects)).toDF(
        "address", "root"
    )
    aliases = components.union(components.select("root", "root").distinct())

    rule_matches = materialize(
        _match_rules(parsed.select("address").union(aliases.select("address")), rules)
    )
    blocked_aliases = aliases.join(
        rule_matches.filter(col("action") == BLOCK), "address"
    )
    blocked_components = blocked_aliases.groupBy("root").agg(
        F.min("address").alias("culprit")
    )
    propagated_blocks = lookup_join(aliases, blocked_components, "root", "inner")
    decisions = rule_matches.join(propagated_blocks, "address", "full").select(
        "address",
        "rule",
        coalesce("action", lit(BLOCK)).alias("verdict"),
        when(isnull("rule"), col("culprit")).alias("blocked_alias"),
    )
    classified = _with_host_and_path(
        lookup_join(parsed.select("page_id", "address"), decisions, "address")
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "blocked_alias"
    ).fillna({"verdict": ALLOW})
