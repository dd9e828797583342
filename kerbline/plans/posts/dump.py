"""Typed tables from the post dump: a full conversion, and a table of each post's latest version."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.frames import cached, distinct_rows, run_concurrently
from kerbline.sources.layouts import (
    LOCAL_TIMESTAMP_FORMAT,
    TEXT,
    FieldFormat,
    malformed,
    filter_valid_lines,
    drop_valid_raw_text,
)
from kerbline.sources.posts import POST_FIELD_FORMATS, parse_posts
from kerbline.sources.tables import POST_LINES, write_tables
from kerbline.sources.text import read_lines, read_ordered_lines, unpack
from kerbline.storage import make_scratch_path
from kerbline.streaming.replay import ReplaySource, replay
from kerbline.streaming.runs import Run, run_stream
from kerbline.streaming.upserts import UpsertTable, read_upsert_table, merge_sink

PREVIEW_ROWS = 10

# Fixed run time that makes the archive conversion reproducible.
ARCHIVE_RUN_TIME = datetime(2024, 1, 1)

_LATEST_COLUMNS = (
    *(
        "id",
        "post_type_id",
        "creation_date",
        "last_activity_date",
        "score",
        "view_count",
    ),
    *("owner_user_id", "title", "tags", "body"),
)
LATEST_POST_SCHEMA = ", ".join(
    f"{name} {POST_FIELD_FORMATS[name].type}" for name in _LATEST_COLUMNS
)


def fill_missing(posts: DataFrame, run_time: datetime) -> DataFrame:
    """Fill null numbers with 0, strings with the literal ``"null"``, and timestamps with ``run_time``."""

    def default_value(fmt: FieldFormat) -> Column:
        if fmt is LOCAL_TIMESTAMP_FORMAT:
            return F.lit(run_time.replace(tzinfo=None).isoformat()).cast(fmt.type)
        return F.lit("null" if fmt is TEXT else 0)

    return posts.withColumns(
        {
            name: F.coalesce(name, default_value(fmt))
            for name, fmt in POST_FIELD_FORMATS.items()
        }
    )


def latest_versions(posts: DataFrame) -> DataFrame:
    """Return the most recently active row per id. Null dates rank oldest; the highest ``line_id`` breaks ties."""
    recency = F.struct("last_activity_date", "line_id")
    latest = F.max_by(F.struct(*posts.columns), recency).alias("latest")
    return posts.groupBy("id").agg(latest).select("latest.*")


class LatestPostsTable:
    """Upserts each post's latest version into ``<path>/posts`` and invalid lines into ``<path>/quarantine``.

    Loads are idempotent and order-independent. Don't mix text files and archived lines in one
    table, since the two sources number their lines differently.
    """

    def __init__(self, path: str):
        self._posts = UpsertTable(f"{path}/posts", ["id"])
        self._quarantine = UpsertTable(f"{path}/quarantine", ["file_name", "line_id"])

    def load(self, lines: DataFrame) -> None:
        reason = F.coalesce("reason", F.when(F.isnull("record.id"), "missing Id"))
        with cached(
            drop_valid_raw_text(parse_posts(lines).withColumn("reason", reason))
        ) as parsed:
            columns = (f"record.{name}" for name in _LATEST_COLUMNS)
            posts = filter_valid_lines(parsed).select(*columns, "line_id")
            merges = [
                partial(self._posts.absorb, posts, latest_versions),
                partial(self._quarantine.absorb, malformed(parsed), distinct_rows),
            ]
            run_concurrently(lines.sparkSession, merges)


def run_post_conversion(
    spark: SparkSession,
    source: str,
    output: str,
    run_time: datetime | None = None,
    keep_nulls: bool = False,
) -> DataFrame:
    """Convert dump files to ``<output>/posts``, quarantine malformed lines, and print a preview.

    Unless ``keep_nulls`` is set, missing attributes are filled with defaults. Timestamps default to
    ``run_time``, or to the current time if it isn't given.
    """
    with cached(drop_valid_raw_text(parse_posts(read_lines(spark, source)))) as parsed:
        posts = filter_valid_lines(parsed).select("record.*")
        if not keep_nulls:
            posts = fill_missing(posts, run_time or datetime.now())
        stored_posts = write_tables(output, posts=posts, quarantine=malformed(parsed))[
            "posts"
        ]
    stored_posts.show(PREVIEW_ROWS)
    return stored_posts


def run_post_merge(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Upsert dump files into the latest-posts table at ``output``, which may already exist."""
    LatestPostsTable(output).load(read_ordered_lines(spark, source))
    return read_upsert_table(spark, f"{output}/posts", LATEST_POST_SCHEMA)


def stream_post_merge(spark: SparkSession, lines: str, output: str, run: Run) -> None:
    """Upsert archived dump lines into the latest-posts table as they arrive."""
    run_stream(
        POST_LINES.stream(spark, lines, run),
        merge_sink(LatestPostsTable(output).load),
        run,
    )


def posts_to_parquet(spark: SparkSession, tables: str) -> DataFrame:
    """Convert the archived dump files to a Parquet table of posts."""
    files = unpack(POST_LINES.load(spark, tables))
    return run_post_conversion(
        spark, files, make_scratch_path(spark, "posts"), ARCHIVE_RUN_TIME
    )


def posts_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the archived dump in micro-batches of whole files, and return the latest posts."""
    replay_source = ReplaySource(
        POST_LINES.load(spark, tables), F.hash("file_name"), POST_LINES.path_in(tables)
    )
    return replay(stream_post_merge, replay_source).upserted(
        LATEST_POST_SCHEMA, "posts"
    )
