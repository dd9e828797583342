"""Table definitions for the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kerbline.sources.tables import Table
from kerbline.storage import materialize_lookup_table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)

# Only a subset of the documents is labelled. Both labels are 0 or 1.
LABELS = Table("labels", "doc_id bigint, quality int, toxic int")

PAGES = Table("pages", "page_id bigint, url string, html string")

EMBEDDINGS = Table("embeddings", "vec_id bigint, embedding array<float>")


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded_docs`` on ``doc_id``. Rows with a null id are kept."""
    excluded_ids = materialize_lookup_table(excluded_docs.select("doc_id"))
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )
