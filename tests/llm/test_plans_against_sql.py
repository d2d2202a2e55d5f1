"""Tests that compare corpus jobs expressible in SQL against their reference queries in DuckDB."""

import duckdb
import pytest

from tests.compare import assert_rows_equal
from tidings.llm import expected, plans


@pytest.mark.parametrize(
    "plan, statement",
    [
        (plans.line_dedup_digests, expected.LINE_DEDUP_DIGESTS_SQL),
        (plans.near_duplicate_components, expected.NEAR_DUPLICATE_COMPONENTS_SQL),
        (plans.best_inner_products, expected.BEST_INNER_PRODUCTS_SQL),
    ],
    ids=["lines", "near duplicates", "inner products"],
)
def test_plan_matches_reference_sql(spark, data_dir, plan, statement):
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    expected_relation = connection.sql(statement)
    result_df = plan(spark, data_dir)
    assert result_df.columns == expected_relation.columns
    assert_rows_equal(result_df, expected_relation.fetchall())
