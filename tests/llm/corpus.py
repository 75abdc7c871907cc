"""Helpers for building small test tables. All text is synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import assert_same_rows, collect_rows, run_sql

SYLLABLES = ("ka", "lo", "mi", "ren", "tus", "vé", "zo", "an", "ber", "ün", "pi", "sha")


def random_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS\n",
    "no\u00a0break \u2003wide \x85next \x1cfile \x00nul",
    "e\u0301 \u0301 ΟΔΟΣ İ 😀😀 漢字、かな。",
    "x" * 20_000,
    "ha " * 3000,
    random_text(0, 30_000),
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, texts, ids=None, **extra_columns):
    """Build a documents DataFrame. IDs count from 0 by default; extra string columns take a constant or a list."""
    ids = range(len(texts)) if ids is None else ids
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    for name, values in extra_columns.items():
        columns[name] = pa.array(
            values if isinstance(values, list) else [values] * len(texts), pa.string()
        )
    return spark.createDataFrame(pa.table(columns))


def collect_sorted_by_id(result, key: str = "doc_id") -> list[dict]:
    return sorted(collect_rows(result), key=lambda row: (row[key] is None, row[key]))


def stored(data_dir, table_name: str = "documents") -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def assert_matches_sql(result, statement: str, data_dir) -> None:
    assert_same_rows(collect_rows(result), collect_rows(run_sql(data_dir, statement)))
