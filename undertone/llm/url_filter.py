"""URL filtering with block and allow rules that follow redirects and canonical links.

URLs connected by a redirect or a canonical link are aliases of the same resource. Blocks propagate to every
alias in a connected component of the link graph, so a blocked site cannot bypass the filter under another URL.
A URL that is explicitly allowed by a rule stays allowed.

The host spans from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lower-cased. The path
spans from there to the next ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
"""

from string import ascii_lowercase, ascii_uppercase
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    length,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    startswith,
    struct,
    substring_index,
    translate,
    trim,
    when,
)

from undertone.llm.columns import let, named, columns_except
from undertone.llm.components import connected_components
from undertone.operators.joins import lookup_join
from undertone.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = "verdict string, host string, path string"
DECISION_COLUMNS = ("host", "path", "rule", "verdict", "blocked_alias")

HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"

# Also match comments and scripts so that tags inside them are skipped.
HEAD_TAGS_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|(?:link|meta)\s[^>]*)"
)

# Query parameters used only for referral tracking.
TRACKING_PARAMETERS = "utm_[a-z]+|fbclid|gclid|ref"


def filter_urls(
    pages: DataFrame, rules: DataFrame, links: DataFrame, url: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` to every row, preserving duplicates.

    ``rules`` follows ``RULES_SCHEMA``. A rule matches its host and all subdomains by path prefix. The longest match
    wins, and ties resolve to allow. A null path matches every path; rules with no host or an unknown verdict are
    ignored. ``links`` has two columns of URLs, which need not appear in ``pages``; rows with a null are ignored.

    A URL with no matching rule is blocked if a rule blocks any of its aliases; ``blocked_alias`` is the first such
    alias in sort order. Other unmatched URLs, including nulls, are allowed.
    """
    aliases = connected_components(links).withColumnRenamed("node", "url")
    urls = pages.select(named(url).alias("url")).union(aliases.select("url"))
    matched = materialize(_match_best_rules(urls, rules))
    blocked = aliases.join(matched.filter(col("verdict") == BLOCK), "url")
    blocked_components = materialize(
        blocked.groupBy("component").agg(F.min("url").alias("blocked_alias"))
    )
    inherited = (
        aliases.join(blocked_components, "component")
        .join(matched, "url", "left_anti")
        .drop("component")
    )
    decisions = matched.unionByName(
        inherited.withColumn("verdict", lit(BLOCK)), allowMissingColumns=True
    )

    keyed_pages = pages.select(
        named(url).alias("url"),
        struct(*columns_except(pages, DECISION_COLUMNS)).alias("page"),
    )
    return keyed_pages.join(decisions, "url", "left").select(
        "page.*",
        extract_host(col("url")).alias("host"),
        extract_path(col("url")).alias("path"),
        "rule",
        coalesce("verdict", lit(ALLOW)).alias("verdict"),
        "blocked_alias",
    )


def extract_host(url: Column) -> Column:
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    return _extract_url_part(url, 2)


def extract_declared_links(
    pages: DataFrame, url: str = "url", markup: str = "html"
) -> DataFrame:
    """Return ``(source, target)`` for the canonical links and meta refresh redirects in each page's HTML."""

    @arrow_udf("string")
    def resolve_urls(bases: pa.Array, references: pa.Array) -> pa.Array:
        return pa.array(
            map(_resolve_url, bases.to_pylist(), references.to_pylist()), pa.string()
        )

    tags = regexp_extract_all(named(markup), lit(HEAD_TAGS_PATTERN), 0)
    tags = pages.select(named(url).alias("source"), explode(tags).alias("tag"))
    tag = col("tag")
    is_canonical = tag.rlike("(?i)^<link") & _extract_attribute(tag, "rel").rlike(
        r"(?i)(^|\s)canonical($|\s)"
    )
    is_refresh = tag.rlike("(?i)^<meta") & (
        lower(_extract_attribute(tag, "http-equiv")) == "refresh"
    )
    refresh_target = regexp_extract(
        _extract_attribute(tag, "content"), r"""(?i)[;,]\s*url\s*=\s*['"]?([^'"]*)""", 1
    )
    reference = when(is_canonical, _extract_attribute(tag, "href")).when(
        is_refresh, refresh_target
    )
    references = (
        tags.select("source", trim(reference).alias("reference"))
        .filter("reference != ''")
        .dropna()
    )
    return references.select(
        "source", resolve_urls(make_valid_utf8("source"), "reference").alias("target")
    )


def infer_redirects(pages: DataFrame, url: str = "url") -> DataFrame:
    """Infer ``(source, target)`` redirects from common URL conventions, for crawls without redirect logs.

    The target uses HTTPS and drops any ``www.`` or ``m.`` prefix, tracking parameters and fragment.
    """
    source = col("source")
    parameters = split(regexp_extract(source, "^[^?#]*[?]([^#]*)", 1), "&")
    query = array_join(
        F.filter(parameters, lambda param: ~param.rlike(f"^({TRACKING_PARAMETERS})=")),
        "&",
    )
    host = regexp_replace(extract_host(source), r"^(www|m)\.(?=.*\.)", "")
    target = concat_ws(
        "?", concat(lit("https://"), host, extract_path(source)), nullif(query, lit(""))
    )
    http_urls = pages.select(named(url).alias("source")).filter(
        source.rlike("(?i)^https?://[^/?#]")
    )
    return http_urls.select(source, target.alias("target"))


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, HOST_AND_PATH_PATTERN, group), lit(""))


def _match_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-priority ``(url, rule, verdict)`` for each distinct URL that matches a rule."""
    rules = rules.filter(
        col("verdict").isin(ALLOW, BLOCK) & (col("host") != "")
    ).select(
        translate("host", ascii_uppercase, ascii_lowercase).alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
        "verdict",
    )
    # A domain suffix with more labels than any rule's domain cannot match.
    max_labels = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1

    def get_domain_suffixes(host: Column) -> Column:
        return array_distinct(
            array(*(substring_index(host, ".", -n) for n in range(1, max_labels + 1)))
        )

    url_domains = urls.select(
        "url",
        explode(let(extract_host(col("url")), get_domain_suffixes)).alias("domain"),
    )
    matches = lookup_join(url_domains, rules, "domain").filter(
        startswith(extract_path(col("url")), "prefix")
    )
    rule = concat("domain", "prefix")
    priority = struct(
        length(rule), col("verdict") == ALLOW, rule.alias("rule"), "verdict"
    )
    return (
        matches.groupBy("url")
        .agg(F.max(priority).alias("best"))
        .select("url", "best.rule", "best.verdict")
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    value = regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|\S+)""", 1)
    return regexp_replace(value, r"""(?s)^(["'])(.*)\1$""", "$2")


def _resolve_url(base: str, reference: str) -> str | None:
    try:
        return urljoin(base, reference.replace("&amp;", "&"))
    except ValueError:
        return None
