"""Each report over the delay table equals a DuckDB statement over the same Parquet files."""

import pytest

from delayscope.plans import airports, quality
from tests.compare import assert_same


def test_column_profile_matches_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(quality.column_profile(spark, folder), folder, quality.COLUMN_PROFILE_SQL)


def test_catalog_views_match_sql(spark, sf001, odd):
    from delayscope.plans import catalog

    for folder in (sf001, odd):
        assert_same(catalog.list_partitions(spark, folder), folder, catalog.LIST_PARTITIONS_SQL, ordered=True)
        assert_same(catalog.scan_registered(spark, folder), folder, catalog.SCAN_REGISTERED_SQL)
        assert_same(catalog.repair_listing(spark, folder), folder, catalog.REPAIR_PARTITIONS_SQL)
