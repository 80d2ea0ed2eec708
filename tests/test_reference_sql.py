"""Every job that has reference SQL returns the same rows as DuckDB does."""

import pytest

from cumulus.plans import queries as Q
from cumulus.plans.sql import reference_sql

from compare import assert_same_rows, duckdb_for

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, sf001, name):
    expected = duckdb_for(sf001).execute(SQL[name]).df()
    got = getattr(Q, name)(spark, sf001)
    assert_same_rows(got, expected)


# Jobs that do not depend on the gated dimension or fact, so they also run on
# inputs with NULLs, repeated rows and repeated keys.
UNGATED = ["normalize_wide_series", "unpivot_series_keep_provinces", "country_day_totals",
           "distinct_series_locations", "check_lookup_coverage", "lookup_duplicate_keys",
           "unused_display_names", "unmatched_country_groups", "repeated_feed_reports",
           "feed_coverage_by_code", "forward_fill_feed_tests", "cumulative_decreases",
           "unreported_series_cells", "stale_series_locations", "check_series_alignment",
           "check_missing_iso3"]
