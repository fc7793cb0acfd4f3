"""Test reports expressible in SQL against their reference queries on sample, edge-case and empty tables."""

import pytest
from tallymill.plans.products import sql as products
from tallymill.plans.products.cleaning import read_cleaned_products
from tests.comparison import assert_matches_sql


@pytest.fixture(params=["sample", "awkward", "empty"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_cleaned_products_match_reference_sql(spark, tables):
    assert_matches_sql(
        read_cleaned_products(spark, tables), tables, products.CLEAN_PRODUCTS_SQL
    )
