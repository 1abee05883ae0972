import duckdb
import pyarrow as pa
import pytest

from tallycast.llm import queries, queries_sql
from tests.compare import assert_same_rows

REFERENCE_SQL = {
    queries.exact_copies: queries_sql.EXACT_DUPLICATE_GROUPS,
    queries.near_copy_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, corpus, query):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{corpus}/documents.parquet'"
        )
        assert_same_rows(
            query(spark, corpus), pa.table(connection.sql(REFERENCE_SQL[query]))
        )
