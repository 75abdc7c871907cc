from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from queuelens.llm import queries
from queuelens.llm.pseudonyms import pseudonymize
from queuelens.llm.quality import ESSENTIAL_RULES, assess_quality
from queuelens.llm.secret_scan import scan_secrets
from queuelens.llm.syncmers import fingerprint_documents
from queuelens.llm.tables import DOCUMENTS_SCHEMA, LABELS_SCHEMA, PAGES_SCHEMA
from queuelens.llm.tokenizer import default_tokenizer_path
from queuelens.sinks.workspace import materialize
from tests.llm.corpus import documents, collect_sorted_by_id, random_text

pytestmark = pytest.mark.filterwarnings("ignore:.*anyone can undo")
# Synthetic email address.
EMAIL = "jane.doe@example.com"


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    for name, schema in {
        "documents": DOCUMENTS_SCHEMA,
        "labels": LABELS_SCHEMA,
        "pages": PAGES_SCHEMA,
    }.items():
        spark.createDataFrame([], schema).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


def test_each_stage_processes_output_of_previous_stage(spark):
    texts = {doc_id: random_text(doc_id, 100) for doc_id in range(20)}
    texts |= {
        0: f"{random_text(0, 99)} {EMAIL}",
        20: f"{texts[5]} more",
        21: "too short",
        22: None,
        None: random_text(23, 100),
    }
    ids = [*texts, 6]
    sources = ["rare" if doc_id == 0 else None for doc_id in ids]
    docs = documents(
        spark,
        [texts[doc_id] for doc_id in ids],
        ids,
        lang=None,
        source=sources,
        size="x",
        kept="x",
    )
    docs = docs.selectExpr("*", "bigint(length(text)) AS n_chars")
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, "unused"))
        results.append(collect_sorted_by_id(docs))
    filtered, deduplicated, pseudonymized, mixed, encoded = results

    assert all(
        list(rows[0]) == ["doc_id", "text", "lang", "source", "n_chars"]
        for rows in results[:-1]
    )
    assert [row["doc_id"] for row in filtered] == [*range(7), *range(6, 21), None]
    assert [row["doc_id"] for row in deduplicated] == [*range(20), None]
    assert (
        pseudonymized[1:] == deduplicated[1:] and EMAIL not in pseudonymized[0]["text"]
    )
    assert all(row in pseudonymized for row in mixed) and Counter(
        row["source"] for row in mixed
    ) == {"rare": 3, None: 18}
    hf_tokenizer = Tokenizer.from_file(default_tokenizer_path())
    assert [np.frombuffer(row["token_ids"], "<u4").tolist() for row in encoded] == [
        hf_tokenizer.encode(row["text"], add_special_tokens=False).ids for row in mixed
    ]


@pytest.mark.parametrize(
    "name", [*(name for name in vars(queries) if name.startswith("run_")), "run"]
)
def test_empty_tables_produce_empty_results(spark, empty_corpus, name):
    result = getattr(corpus_pipeline if name == "run" else queries, name)(
        spark, empty_corpus
    )
    assert result.collect() == [] and result.columns[0] in ("doc_id", "page_id")


def test_native_operators_use_no_python_udfs_or_shuffles(spark, empty_corpus, capsys):
    docs = spark.read.parquet(f"{empty_corpus}/documents.parquet")
    for result in (
        pseudonymize(docs, "made-up key"),
        assess_quality(docs, ESSENTIAL_RULES),
        scan_secrets(docs),
        fingerprint_documents(docs),
    ):
        result.explain()
        plan = capsys.readouterr().out
        assert result.collect() == [] and not any(
            node in plan for node in ("Python", "Pandas", "Arrow", "Exchange")
        )
