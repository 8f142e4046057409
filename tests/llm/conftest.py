import pytest


@pytest.fixture
def documents(spark, sample):
    return spark.read.parquet(f"{sample.folder}/documents.parquet")
