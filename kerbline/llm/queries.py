"""Queries that run each corpus operator with its production settings on a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.frames import create_literal_df
from kerbline.llm.fertility import evaluate_fertility
from kerbline.llm.importance import select_by_quality
from kerbline.llm.jaccard_join import cluster_near_duplicates
from kerbline.llm.main_text import extract_main_text
from kerbline.llm.mixing import compute_sampling_rates, replicate
from kerbline.llm.packing import pack_documents
from kerbline.llm.permutation_index import PermutationIndex
from kerbline.llm.repeated_spans import remove_repeated_spans
from kerbline.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from kerbline.llm.token_files import read_token_files, write_token_files
from kerbline.llm.url_filter import (
    RULE_SCHEMA,
    build_keyword_blocklist,
    apply_url_rules,
)
from kerbline.llm.vocabulary import vocabulary_path
from kerbline.storage import make_scratch_path

# Static allow/block overrides for the crawl, as (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def fertility_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's word and token statistics, and whether it passes the quality filters."""
    vocabularies = [
        vocabulary_path("piece_bpe_32k.model"),
        vocabulary_path("byte_bpe_50k.json"),
    ]
    return evaluate_fertility(DOCUMENTS.load(spark, tables), vocabularies)


def page_main_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Extract each page's main content as plain text, with its length in code points."""
    extracted = extract_main_text(PAGES.load(spark, tables))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_template_blocks")


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block each page using the static rules, falling back to a hostname keyword blocklist."""
    pages = PAGES.load(spark, tables)
    return apply_url_rules(
        pages,
        create_literal_df(spark, URL_RULES, RULE_SCHEMA),
        build_keyword_blocklist(pages),
    )


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    docs = DOCUMENTS.load(spark, tables)
    return replicate(docs, compute_sampling_rates(docs))


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = pack_documents(
        DOCUMENTS.load(spark, tables), vocabulary_path("byte_bpe_50k.json"), end_id=0
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def near_copy_components(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.85 on four-word shingles."""
    return cluster_near_duplicates(
        DOCUMENTS.load(spark, tables), words=4, threshold=0.85
    )


def repeated_span_removal(spark: SparkSession, tables: str) -> DataFrame:
    """Remove spans of 50+ bytes found in earlier documents, returning counts and a digest of the rest."""
    zero = F.lit(0).cast("bigint")
    n_removed = F.aggregate(
        "removed", zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    return remove_repeated_spans(DOCUMENTS.load(spark, tables)).select(
        "doc_id",
        (F.length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_file_contents(spark: SparkSession, tables: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and token id checksum."""
    path = make_scratch_path(spark, "tokens")
    write_token_files(
        DOCUMENTS.load(spark, tables),
        path,
        vocabulary_path("word_bpe_49k.json"),
        end_id=2,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", checksum)


def quality_selection(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's similarity to those labelled high quality, and flag those kept by resampling."""
    return select_by_quality(DOCUMENTS.load(spark, tables), LABELS.load(spark, tables))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors = EMBEDDINGS.load(spark, tables)
    return PermutationIndex.build(vectors).search(
        vectors.filter("vec_id % 100 = 0"), neighbours=10
    )
