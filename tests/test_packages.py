import csv
import json
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from loadwright.estate import (
    catalog,
    dependencies,
    drafts,
    package_lineage,
    packages,
    projects,
)
from loadwright.storage.tables import Export
from loadwright.storage.warehouse import Warehouse
from tests import sample_packages
from tests.package_model import PackageCatalog
from tests.sample_packages import (
    component,
    document,
    data_flow_task,
    output_column,
    reads,
    task,
)
from tests.support import assert_rows, read_table_rows, write_file, write_tables

JOBS = [
    catalog.catalog_tasks,
    catalog.catalog_components,
    catalog.catalog_columns,
    catalog.catalog_connections,
    catalog.catalog_parameters,
    catalog.package_table_usage,
    dependencies.dependency_edges,
    dependencies.dependency_graph,
    dependencies.catalog_stats,
    dependencies.dangling_references,
    dependencies.package_call_closure,
    dependencies.task_run_order,
    drafts.extract_package_mappings,
    package_lineage.package_column_lineage,
]
GRAPH_JOBS = [
    dependencies.package_call_closure,
    dependencies.task_run_order,
    package_lineage.package_column_lineage,
]


@pytest.fixture(scope="module")
def awkward_dir(data_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    return write_tables(folder, data_dir, package_files=sample_packages.FILES)


@pytest.fixture
def project_folder(tmp_path):
    for (project, name), text in sample_packages.TEXTS.items():
        write_file(tmp_path / "estate [old]" / f"project {project}" / name, text)
    return str(tmp_path / "estate [old]")


def assert_matches_model(spark, job, input_dir):
    expected = list(
        getattr(
            PackageCatalog(read_table_rows(input_dir, "package_files")), job.__name__
        )()
    )
    assert expected
    assert_rows(job(spark, input_dir), expected)


def read_export_lines(export_path):
    folder = Path(Export(SparkSession.active(), str(export_path)).folder)
    return [
        line for part in folder.glob("part-*") for line in part.read_text().splitlines()
    ]


@pytest.mark.parametrize("tables", ["data_dir", "spoiled_dir", "awkward_dir"])
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference_model(spark, request, job, tables):
    assert_matches_model(spark, job, request.getfixturevalue(tables))


def test_stored_components_preserve_all_properties(spark, awkward_dir, tmp_path):
    catalog.catalog_components(spark, awkward_dir, str(tmp_path))
    components_df = Warehouse(spark, str(tmp_path)).table("components").read()
    assert components_df.filter("ref_id = 'read'").first().properties == {
        "OpenRowset": "Staff$"
    }


def test_rules_are_listed_in_execution_order(spark, awkward_dir):
    rules_df = package_lineage.trace_package_rules(spark, awkward_dir)
    assert_rows(
        rules_df.select(
            "target_column", "source_column", "transformation_rule", "is_derived"
        ),
        [
            ("Salary", "Pay", "TRIM(Pay) | Convert to i4", True),
            (
                "Total",
                "Pay",
                "TRIM(Pay) | Convert to i4 | #{read.Pay} + #{cast.Pay}",
                True,
            ),
            # Code is transformed only downstream of the lookup.
            ("Country", "Code", "Lookup: ref.Country", False),
            # Rows redirected to the error output bypass the transformation.
            ("Raw", "Pay", None, False),
            ("Loaded", None, "GETDATE()", True),
            ("Orphan", None, None, False),
        ],
    )
    salary_rule = rules_df.filter("target_column = 'Salary'").first()
    assert (salary_rule.source_table, salary_rule.source_file) == (
        "Staff$",
        "staff.xlsx",
    )
    assert (salary_rule.target_table, salary_rule.data_type) == ("ods.Staff", "Integer")
    assert salary_rule.transformation_name == "Derived Column | Data Conversion"


def test_traced_rule_sources_match_reference_lineage(spark, data_dir):
    rules_df = package_lineage.trace_package_rules(spark, data_dir).filter(
        "source_column IS NOT NULL"
    )
    lineage = PackageCatalog(
        read_table_rows(data_dir, "package_files")
    ).package_column_lineage()
    assert_rows(
        rules_df.select(
            "file_id", "destination_ref", "target_column", "source_ref", "source_column"
        ),
        [row for row in lineage if row[4] is not None],
    )


def test_analyzes_all_projects_in_folder(spark, project_folder, tmp_path):
    output_dir = tmp_path / "output"
    summary_df = projects.analyze_projects(spark, project_folder, str(output_dir))
    assert_rows(
        summary_df,
        [
            ("project 1", "ok", 5, 2, 53, 2, 7, 7, 1),
            ("project 2", "no_packages", 0, 0, 0, 0, 0, 0, 0),
            ("project 3", "no_packages", 0, 0, 0, 0, 0, 0, 0),
        ],
    )
    malformed = {
        row[-1] for row in csv.reader(read_export_lines(output_dir / "malformed_files"))
    }
    assert malformed == {"file_name", "Cut.dtsx", "Empty.dtsx"}
    (finding,) = map(json.loads, read_export_lines(output_dir / "findings"))
    assert (finding["source_column"], finding["issues"]) == (
        "Id",
        ["missing_source", "id_type"],
    )
    labels = {
        json.loads(line)["label"]
        for line in read_export_lines(output_dir / "graph_nodes")
    }
    assert "Load Pay-Roll" in labels


def test_rerun_replaces_previous_analysis(spark, project_folder, tmp_path):
    output_dir = tmp_path / "output"
    projects.analyze_projects(spark, project_folder, str(output_dir))
    summary_df = projects.analyze_projects(
        spark, project_folder, str(output_dir), "Step 100%", False
    )
    assert_rows(
        summary_df.filter("packages > 0"), [("project 1", "ok", 1, 0, 2, 1, 1, 1, 0)]
    )
    assert not read_export_lines(output_dir / "findings")
    assert (
        spark.read.parquet(Export(spark, str(output_dir / "tasks")).folder).count() == 2
    )


def test_exports_draft_mappings_as_json_for_single_package(
    spark, awkward_dir, tmp_path
):
    drafts.extract_package_mappings(
        spark, awkward_dir, str(tmp_path), "Step 100%.dtsx", "json"
    )
    assert [json.loads(line) for line in read_export_lines(tmp_path / "mappings")] == [
        {
            "source_table": None,
            "source_file": None,
            "source_column": "Id",
            "target_table": "_target",
            "target_column": "Id",
            "data_type": "Byte",
            "transformation_rule": None,
            "validation_name": None,
            "transformation_name": None,
            "is_derived": False,
        }
    ]


@pytest.fixture
def parsed_packages(spark, monkeypatch):
    """Return an accumulator that counts the package files Spark tasks pass to the parser."""
    parse_count = spark.sparkContext.accumulator(0)
    original_read_documents = packages.read_documents

    def count_packages(batches):
        for batch in batches:
            parse_count.add(
                sum(name.endswith(".dtsx") for name in batch["file_name"].to_pylist())
            )
            yield batch

    def spy_read_documents(files_df, *args):
        return original_read_documents(
            files_df.mapInArrow(count_packages, files_df.schema), *args
        )

    monkeypatch.setattr(packages, "read_documents", spy_read_documents)
    return parse_count


def test_analysis_parses_each_package_once(spark, project_folder, parsed_packages):
    summary = projects.analyze_projects(spark, project_folder).collect()
    assert parsed_packages.value == sum(project.packages for project in summary) == 5


def test_tracing_parses_once_and_traverses_from_written_columns(
    spark, data_dir, tmp_path, parsed_packages, monkeypatch
):
    derived_columns = [
        output_column(f"c{n + 1}", Expression=f"#{{c{n}}} + 1") for n in range(6)
    ]
    components = [
        component(
            "read",
            "OLEDBSource",
            outputs=[output_column("c0"), output_column("unused")],
        ),
        component("derive", "DerivedColumn", outputs=derived_columns),
        component(
            "load", "OLEDBDestination", [reads("c3", "Total")], targets=["Total"]
        ),
    ]
    flow = data_flow_task(
        "chain", components, [("read.out", "derive"), ("derive.out", "load")]
    )
    file = {
        "file_id": 1,
        "file_name": "Chain.dtsx",
        "file_text": document(task("Package", flow)),
    }
    start_nodes = []
    original_reached_from = package_lineage._reached_from

    def spy_reached_from(starts_df, edges_df):
        start_nodes.append([row.src for row in starts_df.collect()])
        return original_reached_from(starts_df, edges_df)

    monkeypatch.setattr(package_lineage, "_reached_from", spy_reached_from)
    input_dir = write_tables(tmp_path, data_dir, package_files=[file])
    rules_df = package_lineage.trace_package_rules(spark, input_dir)
    assert_rows(rules_df.select("source_column", "target_column"), [("c0", "Total")])
    assert start_nodes == [["c3"], ["c0"]] and parsed_packages.value == 1
