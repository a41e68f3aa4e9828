"""Tests that approximation and prediction jobs meet their accuracy bounds."""

import bisect
from collections import Counter, defaultdict

from loadwright.estate import type_suggestions
from loadwright.plain_sql import expand_includes
from loadwright.reports import monitoring
from loadwright.storage.warehouse import Warehouse
from tests.support import assert_rows, create_df, query, read_table_rows, write_tables

LABELS = "source_column string, declared_type string, uses long"


def test_distinct_counts_are_within_five_percent(spark, any_data_dir):
    groups = defaultdict(list)
    for table in ("stg_sales", "stg_employees"):
        for _, load_date, *values in map(
            dict.values, read_table_rows(any_data_dir, table)
        ):
            groups[table, load_date].append(tuple(values))
            groups[table, None].append(tuple(values))
    metrics = monitoring.approx_table_metrics(spark, any_data_dir).collect()
    assert len(metrics) == len(groups)
    for table, load_date, row_count, *estimates in metrics:
        rows = groups[table, load_date]
        assert row_count == len(rows)
        for estimate, exact in zip(
            estimates, [set(rows), {row[0] for row in rows} - {None}]
        ):
            assert abs(estimate - len(exact)) <= max(0.05 * len(exact), 2)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, any_data_dir):
    sql = """
        SELECT load_date, name, list(value ORDER BY value) FILTER (value IS NOT NULL)
        FROM stg_sales
        UNPIVOT INCLUDE NULLS (text FOR name IN (sub_total, total_cost, tax_amount, freight_amount))
        LEFT JOIN ${plans.valid_amounts} USING (text)
        GROUP BY ALL
    """
    amounts = {
        (day, name): values
        for day, name, values in query(any_data_dir, expand_includes(sql))[1]
    }
    profiles = monitoring.approx_amount_profile(spark, any_data_dir).collect()
    assert len(profiles) == len(amounts)
    for row in profiles:
        values = amounts[row.load_date, row.column_name]
        if not values:
            assert row[2:] == (0, *[None] * 6)
            continue
        assert row[2:5] == (len(values), values[0], values[-1])
        for name, quantile in monitoring.QUANTILES.items():
            lo, hi = bisect.bisect_left(values, row[name]), bisect.bisect(
                values, row[name]
            )
            rank_error = min(
                abs(rank - quantile * len(values)) for rank in range(lo + 1, hi + 1)
            )
            assert rank_error <= 0.002 * len(values) + 1


def test_suggestions_beat_majority_baseline_even_on_unseen_names(spark, data_dir):
    warehouse = Warehouse(spark)
    rows = type_suggestions.suggest_mapping_types(
        spark, data_dir, warehouse.folder
    ).collect()
    label_counts = Counter(row.declared_type for row in rows if row.declared_type)
    baseline_error = 1 - max(label_counts.values()) / label_counts.total()
    error_count = sum(
        row.declared_type not in (None, row.suggested_type) for row in rows
    )
    assert error_count / label_counts.total() <= baseline_error / 2
    assert (
        1 - warehouse.reports.latest("type suggestions")["held_out_accuracy"]
        <= baseline_error / 2
    )
    assert all(
        row.suggested_type in label_counts and 0 <= row.confidence <= 1 for row in rows
    )
    assert len({(row[1], row[3]) for row in rows}) == len({row[1] for row in rows})
    assert_rows(type_suggestions.suggest_mapping_types(spark, data_dir), rows)


def test_suggestions_correct_wrong_labels_and_cover_unlabeled_names(spark):
    samples = [
        ("ShipDate", "date", 5),
        ("DUE_DATE2", "date", 5),
        ("end_date", "byte", 1),
    ]
    samples += [("Remark", "string", 20), ("VATDate", None, 1), ("???", None, 1)]
    suggestions_df = type_suggestions.suggest_types(create_df(spark, LABELS, samples))
    by_name = dict(suggestions_df.drop("confidence").collect())
    assert (by_name["end_date"], by_name["VATDate"], by_name["???"]) == (
        "date",
        "date",
        "string",
    )


def test_cross_validation_does_not_leak_held_out_labels(spark):
    unrelated_samples = [(letter * 3, letter, 50) for letter in "abcdefghijkl"]
    scores_df = type_suggestions.cross_validate(
        create_df(spark, LABELS, unrelated_samples)
    )
    assert_rows(scores_df, [(letter, 50, 0) for _, letter, _ in unrelated_samples])


def test_accuracy_by_type_covers_every_labeled_mapping(spark, data_dir):
    sql = """
        SELECT lower(trim(data_type)) AS label, count(*) FROM mapping_rows
        WHERE source_column <> '' AND label <> '' GROUP BY ALL
    """
    scores_df = type_suggestions.type_suggestion_accuracy(spark, data_dir)
    assert_rows(scores_df.select("declared_type", "mappings"), query(data_dir, sql)[1])
    assert scores_df.filter("declared_type = 'string'").first().accuracy > 0.8


def test_suggestions_are_null_without_labels(spark, data_dir, tmp_path):
    rows = [{"mapping_id": 1, "project_id": 1, "source_column": "a", "data_type": " "}]
    input_dir = write_tables(tmp_path, data_dir, mapping_rows=rows)
    assert_rows(
        type_suggestions.suggest_mapping_types(spark, input_dir),
        [(1, "a", None, None, None)],
    )
