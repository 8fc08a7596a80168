"""Apply allow and block rules to URLs and propagate blocks to their aliases, using only DataFrame operations.

Redirects and canonical links indicate that two URLs point to the same page, so each connected component of the link
graph is a group of aliases. Blocking one URL blocks its whole component, except for URLs that a rule allows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstrata.functions.columns import evaluate_once
from airstrata.llm.components import connected_components
from airstrata.llm.frames import (
    named,
    scratch_tables,
    stored,
    with_group_aggregates,
    with_lookup_columns,
)

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_URL_PARTS_PATTERN = r"(?s)\A(.*?://)([^/?#]*)([^?#]*)([^#]*)"
_TRACKING_PARAM_PATTERN = r"(?<=[?&])(?:utm_[a-z]+|gclid|fbclid|ref)=[^&]*&?"
# Matches HTML comments and elements whose contents browsers do not treat as page markup.
_INERT_HTML_PATTERN = r"(?is)<!--(?:-?>|.*?(?:-->|\z))|<(script|style|title|textarea|template|noscript)[\s>].*?(?:</\1|\z)"
_CANONICAL_TAG_PATTERN = r"""(?i)<link\s(?=[^<>]*\brel\s*=\s*["']?canonical\b)[^<>]*>"""
_REFRESH_TAG_PATTERN = (
    r"""(?i)<meta\s(?=[^<>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^<>]*>"""
)


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text from the first `://` up to `/`, `?` or `#`, or an empty string if absent."""
    return F.translate(_extract_url_part(url, 2), _UPPER, _LOWER)


def extract_path(url: Column) -> Column:
    return _extract_url_part(url, 3)


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group_index)


def _normalize_url(url: Column) -> Column:
    """Drop the fragment and lowercase the scheme and host. Return an empty string if the value is not a URL."""
    return F.concat(
        F.translate(_extract_url_part(url, 1), _UPPER, _LOWER),
        extract_host(url),
        extract_path(url),
        _extract_url_part(url, 4),
    )


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a few `(action, host, path)` rules. Load large rule sets from files instead."""
    rule_structs = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules])
    return spark.range(1).select(
        F.inline(
            rule_structs.cast("array<struct<action:string,host:string,path:string>>")
        )
    )


def extract_declared_links(
    pages: DataFrame, *, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Return the `source` and `target` of each page's first canonical link and first meta refresh redirect.

    Tags inside comments and scripts are ignored, and relative targets are resolved against the page URL.
    """
    candidates_df = pages.filter(named(html_column).rlike("(?i)canonical|refresh"))
    stripped_df = candidates_df.select(
        named(url_column).alias("source"),
        evaluate_once(F.regexp_replace(named(html_column), _INERT_HTML_PATTERN, "")),
    )
    html = stripped_df[1]
    canonical_url = F.regexp_extract(
        F.regexp_extract(html, _CANONICAL_TAG_PATTERN, 0),
        r"""(?i)\shref\s*=\s*["']?([^"'\s>]+)""",
        1,
    )
    refresh_url = F.regexp_extract(
        F.regexp_extract(html, _REFRESH_TAG_PATTERN, 0),
        r"""(?i)[;,]\s*url\s*=\s*["']?([^"'\s>]+)""",
        1,
    )
    raw_links_df = stripped_df.select(
        "source", F.explode(F.array(canonical_url, refresh_url)).alias("target")
    ).filter("target != ''")
    absolute_url = _resolve_url(
        F.col("source"), F.replace("target", F.lit("&amp;"), F.lit("&"))
    )
    return raw_links_df.withColumn("target", evaluate_once(absolute_url)).withColumn(
        "target", _remove_dot_segments(F.col("target"))
    )


def _resolve_url(base: Column, target: Column) -> Column:
    """Resolve `target` to an absolute URL against `base`, leaving dot segments such as `../` in place."""
    origin = F.concat(_extract_url_part(base, 1), _extract_url_part(base, 2))
    path = extract_path(base)
    directory = F.coalesce(
        F.nullif(F.regexp_extract(path, r"(?s)\A.*/", 0), F.lit("")), F.lit("/")
    )
    return (
        F.when(target.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(
            target.startswith("//"),
            F.concat(_extract_url_part(base, 1), F.substr(target, F.lit(3))),
        )
        .when(target.startswith("/"), F.concat(origin, target))
        .when(target.startswith("?"), F.concat(origin, path, target))
        .when(target.startswith("#"), base)
        .otherwise(F.concat(origin, directory, target))
    )


def _remove_dot_segments(url: Column) -> Column:
    """Resolve the `.` and `..` segments in a URL path per RFC 3986, never going above the root."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.array_append(acc, segment))
        )

    segments = F.split(F.regexp_replace(extract_path(url), r"/\.\.?\z", "$0/"), "/")
    path = F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )
    has_dot_segments = url.contains("/.") & extract_path(url).rlike(r"/\.\.?(?:/|\z)")
    return F.when(
        has_dot_segments,
        F.concat(
            _extract_url_part(url, 1),
            _extract_url_part(url, 2),
            path,
            _extract_url_part(url, 4),
        ),
    ).otherwise(url)


def infer_redirect_links(pages: DataFrame, *, url_column: str = "url") -> DataFrame:
    """Infer conventional redirects for crawls that have no redirect log.

    Each target uses HTTPS and drops any `www.` or `m.` prefix, tracking parameters and trailing slash.
    """
    url = named(url_column)
    query = F.regexp_replace(
        F.regexp_replace(_extract_url_part(url, 4), _TRACKING_PARAM_PATTERN, ""),
        r"[?&]\z",
        "",
    )
    host = F.regexp_replace(extract_host(url), r"\A(?:www|m)\.(?=.+\.)", "")
    target = F.concat(
        F.lit("https://"),
        host,
        F.regexp_replace(extract_path(url), r"(?<=.)/\z", ""),
        query,
    )
    return pages.filter(url.rlike(r"(?i)\Ahttps?://[^/?#]")).select(
        url.alias("source"), target.alias("target")
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, links: DataFrame, *, url_column: str = "url"
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and `blocked_by` to every row.

    `rules` has the columns `action` (`allow` or `block`), `host` and `path`. A rule matches URLs on its host or any
    subdomain whose path starts with the rule's path. The longest match wins, and ties go to `allow`. `links` holds
    edges from `source` to `target`, treated as undirected. A URL with no matching rule is blocked if its connected
    component contains a URL that a rule blocks; `blocked_by` is the smallest such URL. All other URLs are allowed.

    A URL that is null or has no `://` has an empty host and path, has no aliases, and is allowed. Rules with a null or
    empty host or an unknown action are ignored, and a null path matches every path. Duplicate rows get the same result.
    """
    url = named(url_column)
    with scratch_tables() as store:
        normalized_links_df = links.select(
            _normalize_url(F.col("source")).alias("one"),
            _normalize_url(F.col("target")).alias("other"),
        )
        edges_df = store(normalized_links_df.filter("one != '' AND other != ''"))
        all_urls_df = pages.select(_normalize_url(url).alias("address")).union(
            edges_df.select(F.explode(F.array("one", "other")))
        )
        urls_df = store(all_urls_df.distinct())
        with_rules_df = urls_df.join(
            store(_match_rules(urls_df, store(_normalize_rules(rules)))),
            "address",
            "left",
        )

        components_df = connected_components(edges_df, store).toDF(
            "address", "component"
        )
        with_components_df = with_rules_df.join(
            components_df, "address", "left"
        ).withColumn("component", F.coalesce("component", "address"))
        aggregates = {"blocked_by": (F.min, F.when(~F.col("allows"), F.col("address")))}
        propagated_df = with_group_aggregates(
            store(with_components_df), ["component"], "address", aggregates
        )
        verdicts_df = stored(
            propagated_df.filter("rule IS NOT NULL OR blocked_by IS NOT NULL").drop(
                "component"
            )
        )

    def build_verdict_columns(match: Column) -> dict[str, Column]:
        is_allowed = F.coalesce(match["allows"], match["blocked_by"].isNull())
        return {
            "host": extract_host(url),
            "path": extract_path(url),
            "rule": match["rule"],
            "verdict": F.when(is_allowed, "allow").otherwise("block"),
            "blocked_by": F.when(match["rule"].isNull(), match["blocked_by"]),
        }

    return with_lookup_columns(
        pages, _normalize_url(url), verdicts_df, "address", build_verdict_columns
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    valid_df = rules.filter(
        F.col("action").isin("allow", "block") & (F.col("host") != "")
    )
    domain = F.translate("host", _UPPER, _LOWER)
    prefix = F.coalesce("path", F.lit(""))
    return valid_df.groupBy(domain.alias("domain"), prefix.alias("prefix")).agg(
        F.expr("any(action = 'allow') AS allows")
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best `rule` for each matched URL. Uses only equi-joins, to scale to many rules and URLs per host."""
    address = F.col("address")
    parsed_df = urls.withColumns(
        {"path": extract_path(address), "labels": F.split(extract_host(address), r"\.")}
    )
    # However long a host is, only suffixes with at most as many labels as the longest rule domain can match.
    max_depth = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    depths = F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(max_depth)))
    domains = F.transform(
        depths, lambda depth: F.array_join(F.slice("labels", -depth, depth), ".")
    )
    prefix_lengths_df = rules.select(
        "domain", F.length("prefix").alias("length")
    ).distinct()
    candidates_df = parsed_df.select(
        address, "path", F.explode(domains).alias("domain")
    ).join(prefix_lengths_df, "domain")
    matches_df = candidates_df.withColumn("prefix", F.left("path", "length")).join(
        rules, ["domain", "prefix"]
    )
    rule = F.concat("domain", "prefix").alias("rule")
    best_match_df = matches_df.groupBy(address).agg(
        F.max(F.struct(F.length(rule), "allows", rule)).alias("best")
    )
    return best_match_df.select(address, "best.rule", "best.allows")
