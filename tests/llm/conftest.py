import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents
from upkeep.sources.tables import create_literal_df


def _write_corpus(spark, directory, rows, labels):
    documents(spark, rows).write.parquet(str(directory / "documents.parquet"))
    create_literal_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        str(directory / "labels.parquet")
    )
    return str(directory)


@pytest.fixture(scope="session")
def odd_corpus_dir(spark, tmp_path_factory):
    labels = [(6, 1), (6, 1), (7, None), (None, 0), (9, 1), (11, 0), (99, 0)]
    return _write_corpus(
        spark, tmp_path_factory.mktemp("odd-corpus"), EDGE_CASE_ROWS, labels
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(spark, tmp_path_factory):
    return _write_corpus(spark, tmp_path_factory.mktemp("empty-corpus"), [], [])


@pytest.fixture(params=["small_dir", "odd_corpus_dir"])
def corpus_dir(request):
    """Regular and edge-case (nulls, duplicates, extreme texts) corpora, small enough for brute-force comparison."""
    return request.getfixturevalue(request.param)
