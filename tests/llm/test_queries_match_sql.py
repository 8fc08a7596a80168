import duckdb
import pytest

from airstrata.llm import queries, queries_sql
from tests.llm.corpus import sorted_tuples

QUERIES = {
    queries.nearest_embeddings: queries_sql.NEAREST_EMBEDDINGS,
    queries.exact_copies: queries_sql.EXACT_DUPLICATES,
    queries.near_copy_components: queries_sql.NEAR_DUPLICATE_COMPONENTS,
    queries.infilled_documents: queries_sql.INFILLED_DOCUMENTS,
    queries.embedding_codes: queries_sql.EMBEDDING_CODES,
}


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_root, query):
    data_dir = data_root / "sf0.01"
    conn = duckdb.connect()
    for table_name in ("documents", "embeddings"):
        conn.read_parquet(str(data_dir / f"{table_name}.parquet")).create_view(
            table_name
        )
    expected = conn.sql(QUERIES[query])
    result = query(spark, str(data_dir))
    assert result.columns == expected.columns
    assert sorted_tuples(result.collect()) == sorted_tuples(expected.fetchall())
