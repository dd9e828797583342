"""Extract the main text of web pages by detecting content repeated across pages of the same host.

Each page is tokenized into its words, with a template slot marker before and after each block. The token
streams of a host are concatenated and indexed in a suffix array, where every interval that has a common
prefix of ``min_run`` tokens and spans multiple pages is a repeat. Blocks covered by repeats are
boilerplate, and the element with the most unique text is the article.

Repetition alone is not sufficient, so two more rules apply. Articles quote and copy each other, so a
covered block is removed only if its slot is mostly covered across the host, or if it appears on nearly
every page. Comments and the menus of single-page hosts never repeat, so they are detected from markup.

A host too large for one suffix array is split across shards. Counts are aggregated by 64-bit hashes of
the runs (token n-grams) and slots, so every block is classified using host-wide totals.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.arrays import (
    GOLDEN_RATIO_64,
    max_over_covering_windows,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    run_offsets,
    stable_argsort,
    run_start_mask,
)
from kerbline.llm.outlines import (
    PACKED_OUTLINES_SCHEMA,
    Landmark,
    Outlines,
    compressed,
    decompress_zstd,
)
from kerbline.llm.suffix_arrays import suffix_array
from kerbline.llm.tallies import KeyCounts, sum_counts_across_shards
from kerbline.llm.tasks import (
    SHARD_BYTES,
    Columns,
    map_numbered_groups,
    map_partitions,
    estimate_row_bytes,
    estimate_task_count,
)
from kerbline.llm.texts import TextBatch
from kerbline.llm.url_filter import url_host
from kerbline.storage import materialize_lookup_table, stored, stored_briefly

# The shortest run that can cover a single-word block between two unique blocks.
MIN_RUN = 5

# The run hashes are larger than the text, so aggregate one hash range at a time to limit disk usage.
_HASH_RANGES = 4

# For the same reason, shuffle the pages for one slice of the shards at a time.
_SLICES = 2

_REPEATED_TEXT_WEIGHT = 0.01
_EXTRACTED_SCHEMA = "page_id bigint, url string, text string, n_template_blocks int"
_PARSED_SCHEMA = f"shard int, page_ids array<bigint>, urls array<binary>, run_pages binary, {PACKED_OUTLINES_SCHEMA}"


@dataclass(frozen=True)
class _TemplateThreshold:
    """Minimum number of original pages and minimum repeated share to classify content as template."""

    pages: int
    share: float

    def is_met(
        self, page_counts: np.ndarray, repeated: np.ndarray, total: np.ndarray
    ) -> np.ndarray:
        return (page_counts >= self.pages) & (repeated >= self.share * total)


_SLOT_AROUND_ARTICLE = _TemplateThreshold(pages=2, share=0.5)
_SLOT_IN_ARTICLE = _TemplateThreshold(pages=3, share=0.8)
_BLOCK_IN_ANY_SLOT = _TemplateThreshold(pages=8, share=0.9)


def extract_main_text(pages: DataFrame, min_run: int = MIN_RUN) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text`` and ``n_template_blocks`` (repeats removed).

    The text consists of the article's blocks in page order, joined by two newlines. It excludes menus,
    headers, footers, sidebars, notices, ads, forms, scripts, styles, markup and comments. An article may
    span sibling elements that are marked up as articles, as in a live blog.

    A host too large for one shard is hash-partitioned by page. Each part builds its own suffix array and
    the counts are summed, so splitting does not affect the result. Small hosts share a task.

    Null or empty HTML yields empty text. Pages without a host in their URL are treated as one host. Every
    row is returned, including duplicates and rows with a null id. Duplicate pages never cause an article
    to be classified as boilerplate. Ties between non-sibling articles go to the first. Pages are never
    truncated, other columns are ignored, and empty input returns no rows.
    """
    url = F.col("url").cast("string")
    html = F.col("html").cast("binary")
    keyed = pages.select(
        F.col("page_id").cast("bigint"),
        url,
        html,
        F.xxhash64(url_host(url)).alias("host"),
    )
    num_parts = F.sum(estimate_row_bytes("html")) / SHARD_BYTES.of(pages.sparkSession)
    host_sizes = stored(keyed.groupBy("host").agg(num_parts.alias("parts")))
    slice_size = 1 + int(host_sizes.agg(F.sum("parts")).first()[0] or 0) // _SLICES
    num_shards = slice_size * _SLICES

    # A host's parts get consecutive buckets, so they never share a shard and go to slices round-robin.
    salt = F.pmod(F.xxhash64("page_id", "url"), F.coalesce(F.ceil("parts"), F.lit(1)))
    bucket = F.pmod(F.hash("host") + salt, F.lit(num_shards))
    sharded = keyed.join(
        materialize_lookup_table(host_sizes.filter("parts > 1")), "host", "left"
    ).select(
        *keyed.columns,
        (bucket % _SLICES * slice_size + F.floor(bucket / _SLICES)).alias("shard"),
    )
    parse = partial(_parse_shard, min_run=min_run)
    slices = (
        sharded.filter(F.col("shard").between(i, i + slice_size - 1))
        for i in range(0, num_shards, slice_size)
    )
    parsed_slices = [
        stored(map_numbered_groups(df, "shard", slice_size, parse, _PARSED_SCHEMA))
        for df in slices
    ]
    return _extract_with_host_stats(parsed_slices, num_shards, min_run)


def _extract_with_host_stats(
    parsed_slices: list[DataFrame], num_shards: int, min_run: int
) -> DataFrame:
    """Detect repeats, then articles, then boilerplate, aggregating counts across shards for each stage."""
    parsed = reduce(DataFrame.union, parsed_slices)
    outline_slices = [df.drop("page_ids", "urls", "run_pages") for df in parsed_slices]

    def run_stage(
        stage_fn: Callable, schema: str, materialize: Callable, **side_inputs: DataFrame
    ) -> DataFrame:
        shard_fn = partial(stage_fn, min_run=min_run)
        slices = (
            _map_shards(df, num_shards // _SLICES, shard_fn, schema, side_inputs)
            for df in outline_slices
        )
        return reduce(DataFrame.union, map(materialize, slices))

    temp_storage = ExitStack()

    def materialize_temp(df: DataFrame) -> DataFrame:
        return temp_storage.enter_context(stored_briefly(df))

    with temp_storage:
        count_input = parsed.drop("page_ids", "urls")
        run_counts = {}
        for i in range(_HASH_RANGES):
            count_fn = partial(_count_runs, hash_range=i, min_run=min_run)
            run_counts[f"runs_{i}"] = materialize_temp(
                sum_counts_across_shards(
                    count_input, num_shards, count_fn, width=1, least=2
                )
            )
        marked = run_stage(
            _mark_repeats,
            "shard int, repeats binary, tally binary",
            stored,
            **run_counts,
        )

    side_inputs = {
        "repeats": marked.drop("tally"),
        "slots": _aggregate_counts(marked, num_shards, width=2),
    }
    with temp_storage:
        evidence = run_stage(
            _count_template_evidence,
            "shard int, tally binary",
            materialize_temp,
            **side_inputs,
        )
        min_pages = min(
            rule.pages
            for rule in (_SLOT_AROUND_ARTICLE, _SLOT_IN_ARTICLE, _BLOCK_IN_ANY_SLOT)
        )
        side_inputs["evidence"] = _aggregate_counts(
            evidence, num_shards, width=3, least=min_pages
        )
    extract = partial(_extract_shard, min_run=min_run)
    return _map_shards(
        parsed.drop("run_pages"), num_shards, extract, _EXTRACTED_SCHEMA, side_inputs
    )


def _aggregate_counts(
    shard_counts: DataFrame, num_shards: int, width: int, least: int = 0
) -> DataFrame:
    def deserialize(row: dict) -> KeyCounts:
        return KeyCounts.from_bytes(row["tally"], width)

    return stored(
        sum_counts_across_shards(
            shard_counts.select("shard", "tally"), num_shards, deserialize, width, least
        )
    )


def _map_shards(
    df: DataFrame,
    num_shards: int,
    shard_fn: Callable[[dict], Columns],
    schema: str,
    side_inputs: dict[str, DataFrame],
) -> DataFrame:
    """Left-join each of ``side_inputs`` by shard as a named column, then apply ``shard_fn`` to each shard."""
    num_tasks = estimate_task_count(df.sparkSession, num_shards)
    joined = df.repartitionById(num_tasks, "shard")
    for name, side_input in side_inputs.items():
        copartitioned = side_input.toDF("shard", name).repartitionById(
            num_tasks, "shard"
        )
        joined = joined.join(copartitioned.hint("merge"), "shard", "left")
    return map_partitions(
        joined,
        lambda batches: (
            shard_fn(row) for batch in batches for row in batch.to_pylist()
        ),
        schema,
    )


def _parse_shard(shard: pa.RecordBatch, min_run: int) -> Columns:
    outlines = Outlines.parse(shard["host"].to_numpy(), shard["html"].to_pylist())
    run_pages = compressed(_ShardBlocks(outlines, min_run).run_pages().tobytes())
    ids = shard["page_id"].to_pylist()
    urls = shard["url"].cast(pa.large_binary()).to_pylist()
    return shard["shard"][:1], *(
        [field] for field in (ids, urls, run_pages, *outlines.pack())
    )


def _count_runs(shard: dict, hash_range: int, min_run: int) -> KeyCounts:
    hashes = _ShardBlocks(Outlines.unpack(shard), min_run).runs
    page_counts = np.frombuffer(decompress_zstd(shard["run_pages"]), np.int32)
    selected = np.flatnonzero(
        (page_counts > 0)
        & (hashes // np.uint64(2**64 // _HASH_RANGES + 1) == hash_range)
    )
    return KeyCounts.of(hashes[selected], page_counts[selected])


def _mark_repeats(shard: dict, min_run: int) -> Columns:
    blocks = _ShardBlocks(Outlines.unpack(shard), min_run)
    packed_counts = b"".join(shard[f"runs_{i}"] or b"" for i in range(_HASH_RANGES))
    repeated_hashes = pa.array(KeyCounts.from_bytes(packed_counts, width=1).keys)
    is_repeat = (
        pc.is_in(blocks.runs, repeated_hashes).to_numpy(zero_copy_only=False)
        & blocks.is_within_page
    )
    slot_counts = _ShardRepeats(blocks, is_repeat).slots()
    return (
        [shard["shard"]],
        [np.packbits(is_repeat).tobytes()],
        [slot_counts.to_bytes()],
    )


def _count_template_evidence(shard: dict, min_run: int) -> Columns:
    repeats, in_article = _find_shard_articles(shard, min_run)
    return [shard["shard"]], [repeats.evidence(in_article).to_bytes()]


def _extract_shard(shard: dict, min_run: int) -> Columns:
    repeats, in_article = _find_shard_articles(shard, min_run)
    extracted = repeats.extract(
        in_article, KeyCounts.from_bytes(shard["evidence"], width=3)
    )
    return (
        shard["page_ids"],
        pa.array(shard["urls"], pa.binary()).view(pa.string()),
        *extracted,
    )


def _find_shard_articles(shard: dict, min_run: int) -> tuple[_ShardRepeats, np.ndarray]:
    blocks = _ShardBlocks(Outlines.unpack(shard), min_run)
    is_repeat = np.unpackbits(
        np.frombuffer(shard["repeats"], np.uint8), count=len(blocks.runs)
    )
    repeats = _ShardRepeats(blocks, is_repeat.view(bool))
    return repeats, repeats.articles(KeyCounts.from_bytes(shard["slots"], width=2))


def _infer_article_blocks(
    blocks: np.ndarray, in_article: np.ndarray, is_content: np.ndarray
) -> np.ndarray:
    """Return the indices of the blocks to keep for a page without article markup.

    The article extends back to its title (or the top of the page if it has none) and forward through
    slots it already uses. Comments in other slots and link lists are excluded.
    """
    article_indices = np.flatnonzero(in_article)
    slots = blocks["slot"]
    candidates = np.flatnonzero(is_content & (~blocks["is_link"] | blocks["is_prose"]))
    prefix = candidates[candidates <= article_indices.max(initial=-1)]
    title_index = prefix[blocks["is_title"][prefix]].max(initial=0)
    last_index = candidates[np.isin(slots[candidates], slots[prefix])].max(initial=-1)
    return candidates[
        (candidates >= article_indices.min(initial=title_index))
        & (candidates <= last_index)
    ]


def _find_article(
    blocks: np.ndarray,
    landmarks: list[Landmark],
    weights: list[float],
    unique_excess: list[int],
) -> list[slice]:
    """Return the block ranges of the article's landmarks, falling back to the highest-weighted element.

    In the fallback, an element's weight is the sum over its own blocks only.
    """
    if landmarks:
        return [
            slice(lm.first, lm.stop)
            for lm in _select_article_landmarks(landmarks, weights, unique_excess)
        ]
    element_weights: Counter[tuple[int, int]] = Counter()
    for first, stop, weight in zip(
        blocks["first"].tolist(), blocks["stop"].tolist(), weights
    ):
        element_weights[first, stop] += weight
    return [slice(*max(element_weights, key=element_weights.get, default=(0, 0)))]


def _select_article_landmarks(
    landmarks: list[Landmark], weights: list[float], unique_excess: list[int]
) -> list[Landmark]:
    """Select the highest-weighted landmark and any mostly unique landmarks that share its parent or slot.

    If that landmark is itself a duplicate, repetition is uninformative, so all in its slot are selected.
    """

    def is_unique(landmark: Landmark) -> bool:
        return sum(unique_excess[landmark.first : landmark.stop]) > 0

    best = max(landmarks, key=lambda lm: sum(weights[lm.first : lm.stop]))
    is_duplicate = not is_unique(best)
    siblings = (
        lm for lm in landmarks if lm.parent == best.parent or lm.slot == best.slot
    )
    return [
        lm
        for lm in siblings
        if is_unique(lm) or (is_duplicate and lm.slot == best.slot)
    ]


class _ShardBlocks:
    """A shard's page blocks as arrays, with a hash of the run starting at each token.

    Runs that cross a page boundary are not counted.
    """

    def __init__(self, outlines: Outlines, min_run: int):
        blocks = outlines.blocks
        self.outlines = outlines
        self.page_count = len(outlines.hosts)
        self._min_run = min_run
        self.pages = blocks["page"].astype(np.int64)
        self.words = blocks["words"].astype(np.int64)
        self._page_offsets = np.searchsorted(self.pages, np.arange(self.page_count + 1))
        self.is_title = blocks["is_title"]
        self.is_running = ~(blocks["is_furniture"] | blocks["is_link"])

        # Salt tokens by host so that runs never match across hosts.
        self.hosts = outlines.hosts.view(np.uint64)[self.pages]
        self.slots = mix64(
            blocks["slot"].astype(np.uint64) * GOLDEN_RATIO_64 + self.hosts
        )
        offsets = lengths_to_offsets(self.words + 2)
        self._openings = offsets[:-1]
        closings = offsets[1:] - 1
        self._is_word = np.ones(offsets[-1], bool)
        self._is_word[self._openings] = self._is_word[closings] = False
        self._stream = np.empty(offsets[-1], np.uint64)
        vocabulary = TextBatch.of(outlines.vocabulary)
        self._stream[self._is_word] = vocabulary.hashes(vocabulary.words()).take(
            outlines.words
        )
        self._stream += np.repeat(self.hosts, self.words + 2)
        self._stream[self._openings], self._stream[closings] = self.slots, mix64(
            self.slots
        )

        # Runs and slots share a key space, so the hash of a single-token run must differ from its token.
        self.runs = self._stream + GOLDEN_RATIO_64
        self.is_within_page = np.ones(offsets[-1], bool)
        self._token_offsets = offsets[self._page_offsets]
        for shift in range(1, min_run):
            self.runs *= GOLDEN_RATIO_64
            self.runs[:-shift] += self._stream[shift:]
            self.is_within_page[
                self._token_offsets[self._token_offsets >= shift] - shift
            ] = False

    @cached_property
    def page_of_run(self) -> np.ndarray:
        return lengths_to_parent_indices(np.diff(self._token_offsets))

    def of_page(self, page_index: int) -> slice:
        return slice(*self._page_offsets[page_index : page_index + 2].tolist())

    def run_pages(self) -> np.ndarray:
        """Return each suffix array interval's distinct page count at one of its runs, and 0 elsewhere."""
        order, intervals = suffix_array(self._stream, self._min_run)
        order = order[self.is_within_page[order]]
        intervals = intervals[order]
        page_counts = np.zeros(len(self.runs), np.int32)
        starts = run_offsets(intervals)[:-1]
        is_new_page = run_start_mask(intervals, self.page_of_run[order])
        page_counts[order[starts]] = np.add.reduceat(
            is_new_page, starts, dtype=np.int32
        )
        return page_counts

    def covered_by(self, run_starts: np.ndarray) -> np.ndarray:
        """Count the words in each block covered by the runs starting at the given token positions."""
        is_start = np.zeros(len(self._stream), bool)
        is_start[run_starts] = True
        is_covered = max_over_covering_windows(is_start, self._min_run) & self._is_word
        return np.add.reduceat(is_covered, self._openings, dtype=np.int64)


class _ShardRepeats:
    """A shard's blocks, annotated with the runs that repeat within their hosts.

    Methods return shard-local counts and take host-wide totals as input.
    """

    def __init__(self, blocks: _ShardBlocks, is_repeat: np.ndarray):
        self._blocks = blocks
        self._repeats = np.flatnonzero(is_repeat)
        self._covered = blocks.covered_by(self._repeats)
        self._unique_excess = blocks.is_running * (blocks.words - 2 * self._covered)

    def slots(self) -> KeyCounts:
        """Return the covered and total word counts for each slot."""
        return KeyCounts.of(self._blocks.slots, self._covered, self._blocks.words)

    def articles(self, slot_counts: KeyCounts) -> np.ndarray:
        """Return a mask of the blocks inside each page's article.

        Body text is weighted by the host-wide uniqueness of its slot, so duplicated articles are found too.
        """
        blocks = self._blocks
        covered, total = slot_counts.at(blocks.slots)
        weights = (
            blocks.is_running
            * blocks.words
            * np.maximum(1 - covered / total, _REPEATED_TEXT_WEIGHT)
        )
        in_article = np.zeros(len(weights), bool)
        for page_index, landmarks in enumerate(blocks.outlines.landmarks):
            page_slice = blocks.of_page(page_index)
            scores = (
                weights[page_slice].tolist(),
                self._unique_excess[page_slice].tolist(),
            )
            for article_slice in _find_article(
                blocks.outlines.blocks[page_slice], landmarks, *scores
            ):
                in_article[page_slice][article_slice] = True
        return in_article

    def evidence(self, in_article: np.ndarray) -> KeyCounts:
        """Count original pages per slot, host and repeat, and each slot's covered and total words on them.

        A page is original if most of its article is unique. Duplicate pages do not contribute.
        """
        blocks = self._blocks
        is_original = (
            np.bincount(
                blocks.pages, self._unique_excess * in_article, blocks.page_count
            )
            > 0
        )
        keys = np.concatenate([blocks.slots, blocks.hosts, blocks.runs[self._repeats]])
        page_indices = np.concatenate(
            [blocks.pages, blocks.pages, blocks.page_of_run[self._repeats]]
        )
        counts = np.zeros((3, len(keys)), np.int64)
        counts[0] = _is_first_on_page(keys, page_indices)
        counts[1:, : len(blocks.slots)] = self._covered, blocks.words
        return KeyCounts.of(keys, *(counts * is_original[page_indices]))

    def extract(self, in_article: np.ndarray, evidence: KeyCounts) -> Columns:
        """Return each page's main text and boilerplate block count."""
        blocks = self._blocks
        is_template = self._templates(in_article, evidence)
        outlines = blocks.outlines
        is_content = ~(is_template | outlines.blocks["is_furniture"])
        keep_mask = np.zeros_like(in_article)
        for page_index, landmarks in enumerate(outlines.landmarks):
            page_slice = blocks.of_page(page_index)
            if landmarks:
                keep_mask[page_slice] = in_article[page_slice] & is_content[page_slice]
            else:
                keep_mask[page_slice][
                    _infer_article_blocks(
                        outlines.blocks[page_slice],
                        in_article[page_slice],
                        is_content[page_slice],
                    )
                ] = True
        return outlines.texts(keep_mask), np.bincount(
            blocks.pages[is_template], minlength=blocks.page_count
        )

    def _templates(self, in_article: np.ndarray, evidence: KeyCounts) -> np.ndarray:
        blocks = self._blocks
        slot_counts = evidence.at(blocks.slots)
        in_template_slot = np.where(
            in_article,
            _SLOT_IN_ARTICLE.is_met(*slot_counts) & (2 * self._covered >= blocks.words),
            _SLOT_AROUND_ARTICLE.is_met(*slot_counts),
        )

        host_page_counts = np.zeros(blocks.page_count, np.int64)
        host_page_counts[blocks.pages] = evidence.at(blocks.hosts)[0]
        support = evidence.at(blocks.runs[self._repeats])[0]
        is_common = _BLOCK_IN_ANY_SLOT.is_met(
            support, support, host_page_counts[blocks.page_of_run[self._repeats]]
        )
        is_sitewide = blocks.covered_by(self._repeats[is_common]) == blocks.words
        return (in_template_slot | is_sitewide) & ~(in_article & blocks.is_title)


def _is_first_on_page(keys: np.ndarray, page_indices: np.ndarray) -> np.ndarray:
    """Return a mask of each key's first occurrence per page. Page indices must be ascending per key."""
    order = stable_argsort(keys)
    is_first = np.empty(len(order), bool)
    is_first[order] = run_start_mask(keys[order], page_indices[order])
    return is_first
