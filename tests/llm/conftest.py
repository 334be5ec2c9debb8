"""Fixtures for the corpus tests."""

import re
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrameWriter

from tests.llm.corpus import make_edge_case_documents, write_corpus
from tests.support import get_physical_plan


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    # The URLs are synthetic, and most are deliberately malformed.
    urls = [
        None,
        "",
        "example.net/en/",
        "://",
        "x://NET",
        "x://a.NET/",
        "x://a.net:80/",
        "x://.net/",
    ]
    urls += [
        "x://example.net/en/\n?q",
        "x://aexample.net/en/",
        "x://É.org/fr/#/",
        "a://b://c.net/",
    ]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents=make_edge_case_documents(),
        pages=[(n or None, url, None) for n, url in enumerate(urls)] * 2,
        labels=[
            (7, 1, 0),
            (8, 0, 0),
            (9, 1, None),
            (9, 1, 0),
            (10, 1, 0),
            (2, 0, 0),
            (None, 1, 0),
        ],
    )


@pytest.fixture
def built_ins_only(monkeypatch) -> Iterator[list[str]]:
    """Fail if any Parquet write, or any plan the test adds to the list, uses a Python UDF."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    yield plans
    assert plans
    assert not any(re.search("EvalPython|InPandas|InArrow", plan) for plan in plans)
