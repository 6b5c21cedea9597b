from collections.abc import Callable, Iterable

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "block bucket component count document found lines names node origin score words".split()


@pytest.fixture(scope="session")
def documents(spark) -> Callable[[Iterable[tuple]], DataFrame]:
    """Build a DataFrame from (doc_id, text) rows, with extra columns to expose name collisions."""

    def make_documents_df(rows: Iterable[tuple]) -> DataFrame:
        schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
        table = pa.Table.from_pylist(
            [{"doc_id": i, "text": text} for i, text in rows], schema
        )
        return spark.createDataFrame(table).withColumns(
            dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
        )

    return make_documents_df
