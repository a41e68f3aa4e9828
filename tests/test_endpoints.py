"""Tests for cataloging sources and destinations, using a synthetic SSIS package."""

import pytest

from loadwright.estate import catalog, endpoints
from loadwright.storage.warehouse import Warehouse
from tests.sample_packages import (
    component,
    document,
    element,
    data_flow_task,
    connection_manager,
    reads,
    task,
)
from tests.support import assert_rows, write_tables

LAYOUT = element(
    "DTS:ConnectionManager",
    element(
        "DTS:FlatFileColumns",
        element(
            "DTS:FlatFileColumn",
            ObjectName="A",
            ColumnDelimiter="_x003B_",
            MaximumWidth="50",
        ),
        element(
            "DTS:FlatFileColumn", ColumnDelimiter="|_x000D__x000a_", DataType="129"
        ),
    ),
    ConnectionString=r" D:\in\Sales.csv ",
    Format="Delimited",
    CodePage="1252",
    TextQualifier="_x003C_none_x003E_",
    ColumnNamesInFirstDataRow="True",
)
NAMES = {"refId": "flat", "ObjectName": "Flat", "CreationName": "FLATFILE"}
CONNECTIONS = element(
    "DTS:ConnectionManagers",
    element("DTS:ConnectionManager", element("DTS:ObjectData", LAYOUT), **NAMES),
    connection_manager("db", "OLEDB", "Data Source=server.example.invalid"),
)


def sql_task(ref: str, statement: str) -> str:
    attributes = {"xmlns:S": "urn:s", "S:SqlStatementSource": statement}
    return task(
        ref, data=element("DTS:ObjectData", element("SqlTaskData", **attributes))
    )


def destination(
    ref: str, component_type: str, type_attrs: str, **properties: str
) -> str:
    xml = component(
        ref,
        component_type,
        [reads("x", "Name")],
        targets=["Name", "Unfed"],
        **properties,
    )
    return xml.replace('dataType="i4"', type_attrs, 1)


@pytest.fixture(scope="module")
def folder(data_dir, tmp_path_factory) -> str:
    components = [
        component("file", "FlatFileSource", connection="flat"),
        component(
            "read",
            "OLEDBSource",
            connection="db",
            SqlCommand=" select x from\n[sta].[A]",
        ),
        destination(
            "one",
            "OLEDBDestination",
            'length="10"',
            connection="db",
            OpenRowset="[ods].B",
        ),
        destination(
            "two", "OLEDBDestination", 'dataType="ui1" scale="x"', OpenRowset="ODS.b"
        ),
        destination(
            "out", "FlatFileDestination", "", connection="flat", OpenRowset="unused"
        ),
    ]
    statements = [
        'truncate\ttable "Sta".A;',
        "EXEC load",
        " ",
        "-- UPDATE t",
        "SELECT a_from FROM (x)",
    ]
    tasks = [sql_task(f"t{index}", sql) for index, sql in enumerate(statements)]
    file_contents = {
        "Load.dtsx": document(
            task(
                "Package",
                task("box", *tasks),
                data_flow_task("f", components, []),
                data=CONNECTIONS,
            )
        ),
        "Cut.dtsx": "<cut",
        "Shared.conmgr": document(
            connection_manager("Shared", "FLATFILE", "Data Source=a/b.txt;x=1")
        ),
    }
    files = [
        {"file_id": file_id, "project_id": 1, "file_name": name, "file_text": text}
        for file_id, (name, text) in enumerate(file_contents.items())
    ]
    return write_tables(
        tmp_path_factory.mktemp("project"), data_dir, package_files=files
    )


def test_extracts_verb_and_table_from_sql_statements(spark, folder):
    assert_rows(
        endpoints.catalog_sql_statements(spark, folder).drop("project_id", "file_id"),
        [
            ("task", "t0", 'truncate\ttable "Sta".A;', "TRUNCATE", "Sta.A"),
            ("task", "t1", "EXEC load", "EXEC", None),
            ("task", "t3", "-- UPDATE t", None, None),
            ("task", "t4", "SELECT a_from FROM (x)", "SELECT", None),
            ("component", "read", "select x from\n[sta].[A]", "SELECT", "sta.A"),
        ],
    )


def test_extracts_flat_file_layouts(spark, folder):
    file_fields = 0, "Flat", r"D:\in\Sales.csv", "Delimited", 1252, None, True
    assert_rows(
        endpoints.catalog_flat_files(spark, folder).drop("project_id"),
        [
            (*file_fields, 1, "A", ";", 50, None),
            (*file_fields, 2, None, "|\r\n", None, 129),
            (2, "Shared", "a/b.txt", None, None, None, False, *[None] * 5),
        ],
    )


def test_target_schemas_report_conflicts_and_truncation(spark, folder, tmp_path):
    assert_rows(
        endpoints.derive_target_schemas(spark, folder, str(tmp_path)),
        [
            (1, "ods.b", "name", 2, 2, ["Short", "String"], 10, None, None, True),
            (1, "ods.b", "unfed", 2, 0, ["Integer"], None, None, None, False),
        ],
    )
    malformed_df = Warehouse(spark, str(tmp_path)).table("malformed_packages").read()
    assert_rows(malformed_df, [(1, 1, "Cut.dtsx")])


def test_table_usage_resolves_plain_paths_and_excludes_servers(spark, folder):
    assert_rows(
        catalog.package_table_usage(spark, folder).drop("project_id", "file_id"),
        [("sales.csv", 1, 0, 1), ("sta.a", 1, 0, 0), ("ods.b", 0, 0, 2)],
    )
