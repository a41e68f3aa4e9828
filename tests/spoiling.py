"""Generate a copy of the sample tables with synthetic nulls, duplicates and skewed keys."""

import random
from pathlib import Path

from tests.support import read_table_rows, write_tables

# Per table: its unique key, its other non-nullable columns, and the key columns to skew.
TABLES = {
    "stg_sales": ("row_id", ["load_date"], ["order_number", "employee_identifier"]),
    "stg_employees": ("row_id", ["load_date"], ["employee_id"]),
    "stg_geography": (None, [], []),
    "ods_customers": (None, ["loaded_at"], ["customer_account_number"]),
    "ods_employees": (None, ["loaded_at"], ["employee_id"]),
    "dim_customer": ("customer_key", [], ["customer_account_number"]),
    "dim_employee": ("employee_key", ["current_flag", "start_date"], ["employee_id"]),
    "mapping_rows": ("mapping_id", ["project_id"], ["target_table"]),
    "flow_components": ("component_id", ["component_no", "flow_id"], []),
    "package_files": (
        "file_id",
        ["project_id", "file_name", "modified_at", "file_text"],
        [],
    ),
}
HOT_VALUES = {
    "order_number": "R0000000001",
    "employee_identifier": "E00000001",
    "employee_id": "E00000001",
    "customer_account_number": "C000000000",
    "target_table": "shared.sink",
}


def generate_dirty_tables(data_dir: str, output_dir: Path) -> str:
    rng = random.Random(7)
    tables = {}
    for name, (unique_key, non_null_columns, hot_keys) in TABLES.items():
        rows = read_table_rows(data_dir, name)
        for row in rows:
            for column in sorted(row.keys() - {unique_key, *non_null_columns}):
                draw = rng.random()
                if draw < 0.04:
                    row[column] = (
                        "" if isinstance(row[column], str) and draw < 0.01 else None
                    )
                elif column in hot_keys and draw < 0.35:
                    row[column] = HOT_VALUES[column]
        duplicates = [dict(row) for row in rng.sample(rows, len(rows) // 10)]
        if unique_key:
            for new_id, row in enumerate(
                duplicates, start=max(row[unique_key] for row in rows) + 1
            ):
                row[unique_key] = new_id
        tables[name] = rng.sample(rows + duplicates, len(rows) + len(duplicates))
    return write_tables(output_dir, data_dir, **tables)
