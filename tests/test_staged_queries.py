"""Jobs over the staged tables compared with their SQL statements."""

import pytest

from martforge import jobs
from martforge.plans import staged_sql
from tests.oracle import data_dir, diff, duckdb_rows

CASES = [
    "parse_compact_date", "default_discount", "clean_price", "batch_filter", "conform_types", "one_per_key",
    "latest_per_key", "customer_geo_lookup", "employee_geo_lookup", "product_category_lookup", "check_domain",
    "staged_counts_by_batch", "duplicate_sales_audit", "bad_sales_quarantine", "product_price_history",
    "null_safe_diff", "changed_rows", "new_or_changed_rows", "unseen_or_changed_rows", "exclude_loaded",
    "late_sales_report", "unmatched_sales_keys", "surrogate_key_lookup", "batch_reconciliation",
    "dimension_projection", "scd2_insert", "scd1_upsert", "load_watermark", "load_next_batch", "check_unique",
    "check_references", "star_report", "domain_violations_by_batch", "net_line_total",
]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", CASES)
def test_job_equals_sql(spark, scale, name):
    root = data_dir(scale)
    got = getattr(jobs, name)(spark, root).collect()
    want = duckdb_rows(getattr(staged_sql, name.upper() + "_SQL"), root)
    assert not diff(got, want)
