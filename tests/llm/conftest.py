import re

import pytest
from pyspark.serializers import CloudPickleSerializer

from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_table,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Edge cases: nulls in every column, empty and long texts, duplicates and column conflicts."""
    return with_conflicting_columns(
        spark.createDataFrame(make_edge_case_table()).coalesce(3)
    )


@pytest.fixture(scope="session")
def no_documents(spark):
    return make_documents_df(spark, [])


@pytest.fixture(autouse=True)
def self_contained_tasks(monkeypatch):
    """Fail if a serialized task references a library module that is not shipped with it.

    Local workers could import it from the working directory, but cluster executors could not.
    """
    original_dumps = CloudPickleSerializer.dumps

    def checked_dumps(serializer, task):
        pickled = original_dumps(serializer, task)
        unshipped_modules = re.findall(rb"tripstrata\.(?!llm)\w+", pickled)
        assert not unshipped_modules
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", checked_dumps)
