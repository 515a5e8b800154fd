import pytest
from pyspark.sql import DataFrame


@pytest.fixture(scope="session")
def table(spark):
    """Makes a small ``documents`` table with an extra column whose name an operator might use itself."""

    def make(texts, ids=None) -> DataFrame:
        ids = range(len(texts)) if ids is None else ids
        rows = [(i, t, None if i % 5 == 4 else f"s{i % 3}", "x") for i, t in zip(ids, texts, strict=True)]
        return spark.createDataFrame(rows, "doc_id long, text string, source string, kind string").repartition(3)

    return make


@pytest.fixture(scope="session")
def texts(spark, sf0001):
    return [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]
