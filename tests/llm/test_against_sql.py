"""Check queries that can be expressed in plain SQL against their reference SQL in DuckDB."""

import duckdb
import pytest

from shoptrail.llm import queries
from shoptrail.plain_sql import plain_sql
from tests.support import assert_same_table, job_name


@pytest.mark.parametrize(
    "query", [queries.nearest_embeddings, queries.benchmark_overlap], ids=job_name
)
def test_matches_reference_sql_on_sample_corpus(spark, sample_corpus, query):
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "embeddings"):
        connection.sql(f"CREATE VIEW {table} AS FROM '{sample_corpus}/{table}.parquet'")
    assert_same_table(
        query(spark, sample_corpus).toArrow(),
        connection.sql(plain_sql(query)).to_arrow_table(),
    )
