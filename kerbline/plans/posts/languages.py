"""Tag and programming language statistics from the post dump.

A tag is a language tag if it equals a lower-cased name from the language list; tags are not
lower-cased. Duplicate posts are counted, as are duplicate tags within a post in occurrence counts.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbline.sources.posts import (
    parse_language_names,
    explode_post_tags,
    extract_tag_sets,
)
from kerbline.sources.tables import LANGUAGE_LINES, POST_LINES, write_table
from kerbline.sources.text import read_lines, unpack
from kerbline.storage import materialize_lookup_table, make_scratch_path, stored

FIRST_YEAR, LAST_YEAR = 2010, 2021

# The frequent-items sketch's count error is at most 3.5 * total occurrences / MAX_TRACKED_TAGS.
MAX_TRACKED_TAGS = 16_384


def count_language_tags(
    tags: DataFrame,
    languages: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Return ``tag_count`` per year and language, aggregating before joining the language list."""
    return (
        tags.filter(F.col("post_year").between(first_year, last_year))
        .groupBy("post_year", F.col("tag").alias("language"))
        .agg(F.count("*").alias("tag_count"))
        .join(languages, "language")
        .select("post_year", "language", "tag_count")
    )


def top_languages(counts: DataFrame, places: int = 10) -> DataFrame:
    """Return each year's top languages by count, ranked in ``place``. Ties are broken by name."""
    rank_window = Window.partitionBy("post_year").orderBy(
        F.desc("tag_count"), "language"
    )
    return counts.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= places
    )


def compute_yearly_trends(
    counts: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Return each language's yearly count, share and year-over-year change, zero-filling missing years."""
    counts_by_year = F.map_from_entries(
        F.collect_list(F.struct("post_year", "tag_count"))
    )
    year = F.col("post_year")
    count = F.col("tag_count")
    previous_count = F.when(
        year > first_year, F.coalesce(F.col("by_year")[year - 1], F.lit(0))
    )
    return (
        counts.groupBy("language")
        .agg(counts_by_year.alias("by_year"))
        .withColumn(
            "post_year", F.explode(F.sequence(F.lit(first_year), F.lit(last_year)))
        )
        .withColumn("tag_count", F.coalesce(F.col("by_year")[year], F.lit(0)))
        .select(
            "language",
            "post_year",
            "tag_count",
            F.try_divide(count, F.sum(count).over(Window.partitionBy(year))).alias(
                "tag_share"
            ),
            (count - previous_count).alias("count_change"),
        )
    )


def mark_languages(tags: DataFrame, languages: DataFrame) -> DataFrame:
    """Add an ``is_language`` flag to each tag occurrence."""
    joined = tags.join(languages, F.col("tag") == F.col("language"), "left")
    return joined.select(*tags.columns, F.isnotnull("language").alias("is_language"))


def companion_tags(
    posts: DataFrame, languages: DataFrame, places: int = 10
) -> DataFrame:
    """Return the tags that co-occur most often with each language. Ties are broken by tag name.

    ``posts`` must have a ``tags`` array of distinct values. ``lift`` is the ratio of observed to expected
    co-occurrences under independence. Pairs are exploded from each post's row to avoid a self-join.
    """
    posts = stored(posts)
    tag_counts = posts.select(F.explode("tags").alias("tag")).groupBy("tag").count()
    rank_window = Window.partitionBy("language").orderBy(F.desc("pair_count"), "tag")
    marginal_product = F.col("language_posts").cast("double") * F.col("tag_posts")
    return (
        posts.withColumn("language", F.explode("tags"))
        .join(materialize_lookup_table(languages), "language")
        .select("language", F.explode("tags").alias("tag"))
        .filter(F.col("tag") != F.col("language"))
        .groupBy("language", "tag")
        .agg(F.count("*").alias("pair_count"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .join(tag_counts.toDF("language", "language_posts"), "language")
        .join(tag_counts.toDF("tag", "tag_posts"), "tag")
        .select("language", "tag", "place", "pair_count", "language_posts", "tag_posts")
        .withColumn(
            "lift", F.col("pair_count") * float(posts.count()) / marginal_product
        )
    )


def estimate_frequent_tags(tags: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Return tags with an estimated share of occurrences of at least ``min_share``, in bounded memory."""
    top_k = F.call_function(
        "approx_top_k",
        F.col("tag"),
        F.lit(2 * math.ceil(1 / min_share)),
        F.lit(MAX_TRACKED_TAGS),
    )
    return (
        tags.agg(top_k.alias("top"), F.count("*").alias("total_count"))
        .select(F.inline("top").alias("tag", "count_estimate"), "total_count")
        .filter(F.col("count_estimate") >= min_share * F.col("total_count"))
    )


def run_top_languages(
    spark: SparkSession,
    posts: str,
    languages: str,
    output: str,
    places: int = 10,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Read the post dump and language list, and write a report of the top languages per year."""
    tags = explode_post_tags(read_lines(spark, posts))
    language_names = parse_language_names(read_lines(spark, languages))
    return write_table(
        top_languages(
            count_language_tags(tags, language_names, first_year, last_year), places
        ),
        output,
    )


def run_companion_tags(
    spark: SparkSession, posts: str, languages: str, output: str, places: int = 10
) -> DataFrame:
    """Read the post dump and language list, and write a report of each language's top co-occurring tags."""
    tag_sets = extract_tag_sets(read_lines(spark, posts))
    language_names = parse_language_names(read_lines(spark, languages))
    return write_table(companion_tags(tag_sets, language_names, places), output)


def run_tag_index(
    spark: SparkSession, posts: str, languages: str, output: str
) -> DataFrame:
    """Write the tag occurrences in the dump files to a table partitioned by year."""
    return _write_index(read_lines(spark, posts), read_lines(spark, languages), output)


def _write_index(
    post_lines: DataFrame, language_lines: DataFrame, output: str
) -> DataFrame:
    tags_with_year = explode_post_tags(post_lines).filter(F.isnotnull("post_year"))
    return write_table(
        mark_languages(tags_with_year, parse_language_names(language_lines)),
        output,
        ["post_year"],
    )


def top_languages_per_year(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten most-tagged languages per year from the archived dump files."""
    posts, languages = (
        unpack(table.load(spark, tables)) for table in (POST_LINES, LANGUAGE_LINES)
    )
    return run_top_languages(
        spark, posts, languages, make_scratch_path(spark, "top-languages")
    )


def language_companion_tags(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top ten co-occurring tags for each language, with their lift."""
    posts, languages = (
        unpack(table.load(spark, tables)) for table in (POST_LINES, LANGUAGE_LINES)
    )
    return run_companion_tags(
        spark, posts, languages, make_scratch_path(spark, "companion-tags")
    )


def post_tag_index(spark: SparkSession, tables: str) -> DataFrame:
    """Return each tag occurrence with its post, year and ``is_language`` flag."""
    posts = POST_LINES.load(spark, tables)
    languages = LANGUAGE_LINES.load(spark, tables)
    return _write_index(posts, languages, make_scratch_path(spark, "tag-index"))


def language_trends(spark: SparkSession, tables: str) -> DataFrame:
    """Return the tag count, share and year-over-year change for each language and year."""
    tags = explode_post_tags(POST_LINES.load(spark, tables))
    return compute_yearly_trends(
        count_language_tags(
            tags, parse_language_names(LANGUAGE_LINES.load(spark, tables))
        )
    )


def approx_frequent_tags(spark: SparkSession, tables: str) -> DataFrame:
    """Return the tags that make up about 0.4% or more of all occurrences, with estimated counts."""
    return estimate_frequent_tags(explode_post_tags(POST_LINES.load(spark, tables)))
