"""Tests for physical plan properties that jobs need in order to scale to large inputs."""

import re

import pytest

from loadwright.estate import drafts, inventory, packages, sheets, validation
from loadwright.estate.package_format import ParseDepth
from loadwright.plans import cleansing
from loadwright.reports import employees, monitoring, readiness, sales
from loadwright.sources.tables import read_table
from tests.support import get_physical_plan, setting

LAZY_JOBS = [
    sales.aggregate_sales,
    sales.margin_by_country_month,
    sales.reconcile_sales_loads,
    employees.audit_employee_history,
    employees.diff_employee_loads,
    employees.month_end_payroll,
    readiness.preview_customer_changes,
    readiness.unmatched_lookup_keys,
    readiness.strict_conversion_report,
    monitoring.approx_amount_profile,
    sheets.mapping_conflicts,
    validation.mapping_warnings,
    inventory.component_coverage,
    drafts.derive_mappings,
]


@pytest.mark.parametrize("job", LAZY_JOBS)
def test_plan_has_no_unscalable_operators(spark, data_dir, job):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = get_physical_plan(job(spark, data_dir))
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python|InArrow", plan)


def test_validate_sales_avoids_shuffle_and_parses_each_value_once(spark, data_dir):
    validated_df = cleansing.validate_sales(read_table(spark, data_dir, "stg_sales"))
    plan = get_physical_plan(
        validated_df.filter("error_column IS NULL AND load_date = '2024-01-01'")
    )
    assert "Exchange" not in plan and "customer_addr" not in plan
    assert "EqualTo(load_date" in plan
    assert plan.count("RLIKE(sub_total") == 1


def test_build_draft_mappings_avoids_shuffle(spark, data_dir):
    parsed_df = packages.parse_files(
        read_table(spark, data_dir, "package_files"), ParseDepth.COLUMNS
    )
    assert "Exchange" not in get_physical_plan(drafts.build_draft_mappings(parsed_df))
