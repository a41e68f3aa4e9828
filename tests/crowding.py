"""Small synthetic tables with random, low-cardinality values that produce many ties and cycles."""

import random
from datetime import date, datetime
from pathlib import Path

from loadwright.plans.model import SALES_FIELDS
from tests.support import write_tables

TEXTS = ["a", "a", "a", "a", "a", "a", "A", "", None]
KEYS = [*"ABCDEFGHIJKL", "a", " A", "", None, "￮", "😀"]
NAMES = [*"abcdefghijklmnopqrstuvwxyz", "A", "b.CSV", "c-1.xls", "", None]
DAYS = [date(2021, month, day) for month in (1, 2, 3) for day in (1, 2, 27, 28)]
DAY_TEXTS = [
    "1/2/2021",
    "01/02/2021",
    "2021-02-28",
    " 2/3/2021",
    "31/12/2020",
    "30/2/2021",
    None,
]
AMOUNTS = ["1", "1,0", "-0", "5000", "-999999,9999", "0,0001", "0,0001", "1.5", None]
LOADS = [date(2024, month, 1) for month in (1, 2, 3, 5)]
TIMESTAMPS = [
    datetime(2021, 2, 28, 1),
    datetime(2021, 2, 28, 1, 0, 0, 1),
    datetime(2021, 3, 2),
]
CLASSES = [
    "X.OLEDBSource",
    "X.Destination",
    "X.Lookup",
    "DerivedColumn",
    "X.DataConvert",
    None,
]

PERSON = {"first_name": TEXTS, "city": TEXTS, "country": TEXTS}
CUSTOMER = PERSON | {"customer_account_number": KEYS}
EMPLOYEE = PERSON | {"employee_id": KEYS, "salary": [1, 1, 1, -2, None]}
SALE = dict.fromkeys(SALES_FIELDS, TEXTS) | {
    **dict.fromkeys(
        ["order_number", "customer_account_number", "employee_identifier"], KEYS
    ),
    **dict.fromkeys(["order_date", "ship_date"], DAY_TEXTS),
    **dict.fromkeys(["sub_total", "total_cost", "tax_amount"], AMOUNTS),
}
STAFF = {
    "employee_id": KEYS,
    "city": TEXTS,
    "country_code": TEXTS,
    "birth_date": DAY_TEXTS,
}
VERSION = {
    "current_flag": [0, 1],
    "start_date": DAYS,
    "end_date": [*DAYS, None, None, None],
}
MAPPING = {
    "project_id": [1, 2, 3],
    "source_table": NAMES,
    "source_file": [None, None, "", "b.csv"],
    "target_table": NAMES,
    "source_column": [*TEXTS, "Holiday", "key_total"],
    "target_column": [*TEXTS, "END", "a b"],
    "data_type": ["Long", "long", "Date ", "", None],
    "transformation_rule": [
        None,
        "",
        "CASE\nWHEN",
        "suser_name() + newid()",
        "broadcast (x)",
    ],
    "is_derived": [True, False, None],
}


def generate_dense_tables(data_dir: str, output_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)

    def generate_rows(count: int, choices: dict, id_col: str = "") -> list[dict]:
        return [
            {name: rng.choice(values) for name, values in choices.items()}
            | {id_col: row_id}
            for row_id in rng.sample(range(1, 1_000), count)
        ]

    def generate_arrays(values: list, max_length: int) -> list:
        return [
            None,
            *(rng.choices(values, k=rng.randint(0, max_length)) for _ in range(60)),
        ]

    ids = [*range(12), None]
    column_choices = {
        "lineage_id": ids[:-1],
        "input_ids": generate_arrays(ids, 3),
        "expr_text": NAMES,
    }
    columns = generate_rows(
        200,
        column_choices | {"column_name": NAMES, "data_type": ["i4", "ui1", "", None]},
    )
    component_choices = {
        "flow_id": range(20),
        "component_no": range(10),
        "flow_name": ["My flow-1", None],
        "class_id": CLASSES,
        "open_rowset": ["[t]", " ", "", None],
        "sql_command": ["select 1 from\n'u', v", "", None],
        "upstream_nos": generate_arrays(ids, 3),
        "column_list": generate_arrays(columns, 4),
    }
    salary_choices = {"salary": ["$1,000", "1000", "1000", "x", None]}
    return write_tables(
        output_dir,
        data_dir,
        stg_sales=generate_rows(400, SALE | {"load_date": LOADS}, "row_id"),
        stg_employees=generate_rows(
            90, STAFF | salary_choices | {"load_date": LOADS}, "row_id"
        ),
        stg_geography=generate_rows(
            8, {"country_code": TEXTS, "country_name": KEYS, "continent": KEYS}
        ),
        ods_customers=generate_rows(60, CUSTOMER | {"loaded_at": TIMESTAMPS}),
        ods_employees=generate_rows(60, EMPLOYEE | {"loaded_at": TIMESTAMPS}),
        dim_customer=generate_rows(15, CUSTOMER, "customer_key"),
        dim_employee=generate_rows(45, EMPLOYEE | VERSION, "employee_key"),
        mapping_rows=generate_rows(60, MAPPING, "mapping_id"),
        flow_components=generate_rows(180, component_choices, "component_id"),
    )
