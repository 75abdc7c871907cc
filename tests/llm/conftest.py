import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, stored


@pytest.fixture(scope="session")
def corpus_dir(sample_dir, tmp_path_factory):
    """Return a directory with the sample corpus, plus each edge-case text added twice to documents and pages."""
    data_dir = tmp_path_factory.mktemp("corpus")
    edge_cases = list(enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS], 10**12))
    tables = {
        "documents": stored(sample_dir)
        + [{"doc_id": doc_id, "text": text} for doc_id, text in edge_cases],
        "pages": stored(sample_dir, "pages")
        + [{"page_id": page_id, "html": text} for page_id, text in edge_cases],
        "labels": stored(sample_dir, "labels"),
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), data_dir / f"{name}.parquet")
    return str(data_dir)
