"""Queries that run each operator on a data folder's tables and return a result small enough to audit.

Each SQL constant is the DuckDB reference implementation of the query below it. The tests compare the two.
"""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.llm import (
    bpe,
    mixing,
    quality,
    secret_scan,
    token_files,
    toxicity,
    warc_reader,
    warc_writer,
)
from queuelens.llm.near_duplicates import find_near_duplicates
from queuelens.llm.pseudonyms import pseudonymize
from queuelens.llm.tables import read_documents, read_labels, read_pages
from queuelens.sinks.workspace import materialize, create_scratch_folder

# Spark redacts settings with "secret" in their names from its logs.
PSEUDONYM_KEY_CONF = "spark.queuelens.pseudonyms.secret"
DEMO_KEY = "a public key for trial runs"
SOURCE_WEIGHTS = mixing.cyclic_weights(5, 2, 1)
EOS_TOKEN_ID = 1


def get_pseudonym_key(spark: SparkSession) -> str:
    if key := spark.conf.get(PSEUDONYM_KEY_CONF, None):
        return key
    warnings.warn(
        f"{PSEUDONYM_KEY_CONF} is not set, so anyone can undo these pseudonyms.",
        stacklevel=2,
    )
    return DEMO_KEY


def run_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by pseudonyms, along with the pseudonym spans."""
    rewritten = pseudonymize(read_documents(spark, data_dir), get_pseudonym_key(spark))
    return rewritten.select(
        "doc_id",
        "text",
        F.size("pii_spans").cast("bigint").alias("n_pseudonyms"),
        "pii_spans",
    )


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text) AS shingle
    FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n_words - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), pairs AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM pairs JOIN sizes one ON one.doc_id = a JOIN sizes other ON other.doc_id = b
    WHERE 100 * common >= 85 * (one.n_shingles + other.n_shingles - common)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using three-word shingles and a similarity threshold of 0.85."""
    return find_near_duplicates(
        read_documents(spark, data_dir), shingle_words=3, threshold=0.85
    )


def with_digests(encoded: DataFrame) -> DataFrame:
    """Add SHA-256 digests of the token ids and the decoded text, and drop the `decoded` column."""
    digests = {
        "ids_sha256": F.sha2("token_ids", 256),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return encoded.withColumns(digests).drop("decoded")


def run_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both results."""
    encoded = bpe.encode_documents(
        read_documents(spark, data_dir), tokenizer_path, with_decoded=True
    )
    return with_digests(encoded).drop("token_ids")


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with a 20% holdout."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_documents(spark, data_dir)
    scored = toxicity.score_toxicity(
        docs,
        toxicity.train_toxicity(docs, read_labels(spark, data_dir).filter(~held_out)),
    )
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
    )


QUALITY_VERDICTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, place, word = lag(word) OVER text AS echo,
        list(word) OVER (text ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
), marked AS (
    SELECT doc_id, echo, bool_or(twice) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS repeated
    FROM (SELECT *, len(ahead) = 5 AND count(*) OVER (PARTITION BY doc_id, ahead) > 1 AS twice FROM placed)
), counted AS (
    SELECT doc_id, count(*) FILTER (echo) AS n_echoes, count(*) FILTER (repeated) AS n_repeated
    FROM marked GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_repeated, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT (
        base_failed OR 10 * n_symbols > n_words OR 10 * n_dup_lines > n_words OR 2 * n_echoes > n_words
        OR word_chars > 20 * n_words OR 100 * len(regexp_extract_all(body, '\p{Lu}')) > 60 * word_chars
        OR 100 * len(regexp_extract_all(body, '[^\p{L}\p{M}\x20\x09-\x0D]')) > 70 * word_chars
    ) AS kept
FROM texts LEFT JOIN counted USING (doc_id)
"""


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic signals, whether it fails an essential rule, and whether it passes all rules."""
    signals = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    base_failed = F.array_contains(
        F.array(*(rule.rejects(F.col) for rule in quality.ESSENTIAL_RULES)), True
    )
    assessed = quality.assess_quality(read_documents(spark, data_dir), report=signals)
    return assessed.select("doc_id", *signals, base_failed.alias("base_failed"), "kept")


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix whose source weights cycle through 5, 2, 1."""
    sizes = materialize(
        read_documents(spark, data_dir).select(
            "doc_id", "source", mixing.word_count().alias("size")
        )
    )
    plan = mixing.plan_mix(sizes, SOURCE_WEIGHTS, F.col("size"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's pattern-based findings, plus a list of all its findings."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secret_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    pattern_kinds = [rule.kind for rule in secret_scan.SECRET_PATTERNS]
    return secret_scan.scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans("secret_spans").alias("spans"),
    )


def run_token_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write all documents as packed token files, then read back each one's offset, token count and checksum."""
    folder = f"{output or create_scratch_folder(spark, 'tokens')}/token_files"
    token_files.write_token_files(
        read_documents(spark, data_dir), folder, EOS_TOKEN_ID, tokenizer_path
    )
    stored = token_files.read_token_files(spark, folder)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
        CASE WHEN strlen(html) >= 100 THEN nullif(min(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""


def run_web_archives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to ZIP-packaged web archives, then read each record by byte range and return its metadata."""
    folder = f"{output or create_scratch_folder(spark, 'archives')}/web_archives"
    warc_writer.write_archives(read_pages(spark, data_dir), folder)
    records = warc_reader.read_records(
        warc_reader.read_index(warc_writer.written_packages(spark, folder))
    )
    return warc_reader.describe_captures(records).selectExpr(
        "bigint(page) AS page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "bigint(refers_to) AS refers_to",
    )
