"""Readers for a data folder's corpus tables, with helpers for column selection and size-limited broadcasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.sources.tables import ensure_parallelism, read_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, toxic bigint"
PAGES_SCHEMA = "page_id bigint, url string, html string"

BROADCAST_IDS = 4_000_000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        read_table(spark, data_dir, "documents", DOCUMENTS_SCHEMA), "doc_id"
    )


def select_document_columns(docs: DataFrame) -> DataFrame:
    return docs.select(*(column.split()[0] for column in DOCUMENTS_SCHEMA.split(", ")))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels", LABELS_SCHEMA)


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        read_table(spark, data_dir, "pages", PAGES_SCHEMA), "page_id"
    )


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of one or two id columns if it has at most `BROADCAST_IDS` rows.

    This avoids shuffling the other side of the join, usually the texts. Larger tables use a sort-merge join.
    """
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids.hint("merge")
