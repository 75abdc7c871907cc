"""Preprocessing pipeline that converts raw documents into token ids for a training mix.

Each stage consumes the output of the previous one. All stages except the last return only the columns of the
documents table. Texts are never truncated, and empty input produces empty output. Duplicate rows and rows
with nulls get no special handling unless a stage documents otherwise.
"""

from pyspark.sql import DataFrame, SparkSession

from queuelens.llm.bpe import encode_documents
from queuelens.llm.mixing import mix_documents
from queuelens.llm.near_duplicates import drop_near_duplicates
from queuelens.llm.pseudonyms import pseudonymize
from queuelens.llm.quality import drop_low_quality
from queuelens.llm.queries import SOURCE_WEIGHTS, get_pseudonym_key, with_digests
from queuelens.llm.tables import select_document_columns, read_documents
from queuelens.sinks.workspace import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, such as those with null or empty text."""
    return drop_low_quality(select_document_columns(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (0.8 similarity threshold on five-word shingles).

    Duplicate rows are reduced to one copy. All rows with no words or no id are retained.
    """
    return drop_near_duplicates(select_document_columns(docs))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize personal data in the text, preserving all rows, text lengths and nulls."""
    return select_document_columns(pseudonymize(docs, get_pseudonym_key(spark)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to three times, with the same id) to match the source weights.

    A null source is treated as a separate source. Documents with no words are dropped.
    """
    return mix_documents(select_document_columns(docs), SOURCE_WEIGHTS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into `token_ids` (none for null text) and add digests of the ids and the decoded text."""
    return with_digests(encode_documents(docs, with_decoded=True))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("pseudonyms", replace_personal_data),
    ("source_mix", mix_sources),
    ("bpe_round_trip", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result to shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
