"""Allow or block pages by URL, using only built-in DataFrame functions and no join on the pages.

Each URL expands to candidate keys: the host suffix and path prefix combinations that could match an
entry. A Bloom filter cascade is built with all candidate keys as its universe, so lookups are exact.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.bloom_cascade import MAX_KEYS, BloomCascade
from kerbline.settings import Setting
from kerbline.storage import stored

# Keys per cascade. Longer lists are hash-partitioned into several cascades, applied in sequence.
CASCADE_KEYS = Setting("spark.kerbline.llm.cascadeKeys", MAX_KEYS // 2)

RULE_SCHEMA = "verdict string, host string, path string"

# Hostname keywords that indicate adult, gambling, drug, spam and advertising sites.
UNWANTED_HOST_WORDS = (
    *("adult", "porn", "xxx"),
    *("bets", "betting", "casino", "poker"),
    *("pills", "viagra"),
    *("ads", "adserver", "spam"),
)

# Entry kinds, in increasing order of precedence among entries of equal length.
_LISTED, _ALLOW, _BLOCK = range(3)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``; empty if absent."""
    return _ascii_lower(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host to ``?`` or ``#``; empty if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def build_keyword_blocklist(
    pages: DataFrame, words: Sequence[str] = UNWANTED_HOST_WORDS
) -> DataFrame:
    """Return each ``host`` containing any of ``words`` as a whole word, as a fallback for a curated blocklist."""
    hosts_df = pages.select(url_host(F.col("url")).alias("host"))
    keywords = F.lit(list(words)).cast("array<string>")
    return hosts_df.filter(
        F.arrays_overlap(F.split("host", "[^a-z]+"), keywords)
    ).distinct()


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, blocklist: DataFrame | None = None
) -> DataFrame:
    """Return each page's ``host``, ``path``, matching ``rule`` and ``verdict``.

    ``rules`` has the columns ``verdict`` (``allow`` or ``block``), ``host`` and ``path``. A rule matches
    its host and all subdomains when its path is a prefix of the URL's path. The longest match wins, with
    ties broken by the longer host and then in favour of ``block``. ``rule`` is the winning rule's host
    and path. If no rule matches, ``rule`` is null, and the page is blocked if its host equals or is a
    subdomain of a ``host`` in ``blocklist``.

    A URL that is null or has no ``://`` gets an empty host and path and is allowed. Every row is
    evaluated, including duplicates and rows with a null id. Empty input returns no rows. Entries with
    no host or an unknown verdict are ignored, and a null path is treated as empty. URLs may have any
    length, and other columns are ignored.
    """
    url = F.col("url").cast("string")
    urls_df = pages.select(
        "page_id", url_host(url).alias("host"), url_path(url).alias("path")
    )
    urls_df = urls_df.withColumn("match", F.lit(None))
    entries_df = stored(_build_rule_entries(rules, blocklist))
    page_count = pages.count()
    num_buckets = 1 + entries_df.count() // CASCADE_KEYS.of(pages.sparkSession)
    for bucket in range(num_buckets):
        bucket_df = entries_df.filter(
            F.pmod(F.hash("key"), F.lit(num_buckets)) == bucket
        )
        urls_df = _with_best_match(
            stored(urls_df) if bucket else urls_df, page_count, bucket_df
        )

    kind = F.col("match.kind")
    return urls_df.select(
        *("page_id", "host", "path"),
        F.when(kind != _LISTED, F.col("match.text")).alias("rule"),
        F.when(kind != _ALLOW, "block").otherwise("allow").alias("verdict"),
    )


def _build_rule_entries(rules: DataFrame, blocklist: DataFrame | None) -> DataFrame:
    """Return the ``key`` and ``shape`` (kind, host label count, path length) of each rule and blocklist host."""
    kind = F.when(F.col("verdict") == "allow", _ALLOW).when(
        F.col("verdict") == "block", _BLOCK
    )
    entries_df = rules.select(
        kind.alias("kind"), "host", F.coalesce("path", F.lit("")).alias("path")
    )
    if blocklist is not None:
        entries_df = entries_df.union(
            blocklist.select(F.lit(_LISTED), "host", F.lit(""))
        )
    shape = F.array("kind", F.size(F.split("host", r"\.")), F.length("path"))
    key = _key(F.col("kind"), F.concat(_ascii_lower(F.col("host")), "path"))
    valid_df = entries_df.filter("kind IS NOT NULL AND host != ''")
    return valid_df.select(key.alias("key"), shape.alias("shape")).distinct()


def _with_best_match(
    urls_df: DataFrame, url_count: int, entries_df: DataFrame
) -> DataFrame:
    """Update each URL's ``match`` if ``entries_df`` contains a higher-precedence match."""
    shapes = F.collect_set("shape")
    shapes_json, shape_count = entries_df.agg(F.to_json(shapes), F.size(shapes)).first()

    def build_candidate(shape: Column) -> Column:
        kind = shape[0]
        host = F.call_function("substring_index", F.col("host"), F.lit("."), -shape[1])
        text = F.concat(host, F.left("path", shape[2]))
        precedence = F.array(
            (kind != _LISTED).cast("int"), F.length(text), F.length(host)
        )
        return F.struct(
            precedence.alias("precedence"), kind.alias("kind"), text.alias("text")
        )

    candidates = F.transform(
        F.from_json(F.lit(shapes_json), "array<array<int>>"), build_candidate
    )
    universe_df = urls_df.select(F.inline(candidates)).select(
        _key(F.col("kind"), F.col("text")).alias("key")
    )
    cascade = BloomCascade.of(entries_df, universe_df, url_count * shape_count)
    matches = F.filter(
        candidates,
        lambda candidate: cascade.contains(_key(candidate["kind"], candidate["text"])),
    )
    return urls_df.withColumn("match", F.greatest("match", F.array_max(matches)))


def _key(kind: Column, text: Column) -> Column:
    return F.concat(kind.cast("string"), text)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
