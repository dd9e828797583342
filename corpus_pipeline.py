"""Convert raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SCRATCH corpus_pipeline.py TABLES OUTPUT

Each stage takes the SparkSession, the previous stage's output and the table directory. All stages but
the last return only the columns of ``documents``. Every stage returns an empty result for empty input
and supports texts of any length. See the underlying operator's docstring for full details.
"""

from __future__ import annotations

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbline.llm.importance import drop_low_quality
from kerbline.llm.jaccard_join import drop_near_duplicates
from kerbline.llm.mixing import compute_sampling_rates, replicate
from kerbline.llm.packing import pack_documents
from kerbline.llm.repeated_spans import deduplicate_substrings
from kerbline.llm.tables import DOCUMENTS, LABELS
from kerbline.llm.vocabulary import vocabulary_path
from kerbline.session import build_session
from kerbline.storage import stored, stored_briefly


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample towards documents labelled good. Drops null and blank texts; ties keep the smaller id."""
    return drop_low_quality(_select_document_columns(docs), LABELS.load(spark, sf_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (word 5-gram Jaccard, 0.8) and all blank texts."""
    return drop_near_duplicates(_select_document_columns(docs), words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50+ bytes that occur in a lower-id document. Null and empty texts are unchanged."""
    return deduplicate_substrings(_select_document_columns(docs), min_bytes=50)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources (including null), weighted by the square root of size. Replicas keep their id."""
    return replicate(
        _select_document_columns(docs), compute_sampling_rates(docs), copy=None
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including replicas, into 2,048-token sequences. A null text yields only EOS."""
    return pack_documents(
        docs, vocabulary_path("byte_bpe_50k.json"), end_id=0, capacity=2048
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the packed chunks of ``documents`` in ``sf_dir``, materializing each stage as Parquet."""
    docs = DOCUMENTS.load(spark, sf_dir)
    *preprocessing_stages, (_, pack) = STAGES
    with ExitStack() as stack:
        for _, stage in preprocessing_stages:
            docs = stack.enter_context(stored_briefly(stage(spark, docs, sf_dir)))
        return stored(pack(spark, docs, sf_dir))


def _select_document_columns(docs: DataFrame) -> DataFrame:
    return docs.select(*StructType.fromDDL(DOCUMENTS.schema).names)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("kerbline corpus pipeline"), args.tables).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
