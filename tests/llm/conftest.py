"""DataFrame fixtures for the curation operator tests."""

import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import DOCS_SCHEMA

# Output and intermediate column names used by the operators.
_CONFLICTING_COLUMNS = (
    "block canopy component_id count digest item_id kept key label lane lang_pred language listed "
    "matches n_shingles n_tokens node piece rank root row score shard signature size text_hash"
)


@pytest.fixture(scope="session")
def docs(frame):
    """Return a factory for three-partition DataFrames with extra columns to test name collisions."""

    def create_docs_df(rows, schema=DOCS_SCHEMA):
        df = frame(list(rows), schema).repartition(3)
        extra_columns = [
            name for name in _CONFLICTING_COLUMNS.split() if name not in df.columns
        ]
        return df.withColumns(dict.fromkeys(extra_columns, F.lit("mine")))

    return create_docs_df
