"""Tests for flattened workflows against a reference model. Random packages are synthetic."""

import itertools
import random
from collections import defaultdict
from xml.etree import ElementTree

from loadwright.estate.workflows import derive_workflows
from loadwright.storage.warehouse import Warehouse
from tests.package_model import compute_distances
from tests.support import assert_rows, read_table_rows, write_tables


def get_attribute(element, name):
    return next(
        (value for key, value in element.items() if key.split("}")[-1] == name), None
    )


def extract_jobs(root):
    tasks = {}
    parents = {}
    successors = defaultdict(set)

    def visit(container, parent):
        for task in container.findall("{*}Executables/{*}Executable"):
            name = get_attribute(task, "refId") or ""
            tasks.setdefault(name, task)
            parents.setdefault(name, parent)
            visit(task, name)

    def is_disabled(name):
        self_disabled = (
            name is not None and get_attribute(tasks[name], "Disabled") == "True"
        )
        return self_disabled or name is not None and is_disabled(parents[name])

    visit(root, None)
    for name, parent in parents.items():
        successors["start", name].add(("end", name))
        successors["start", parent].add(("start", name))
        successors["end", name].add(("end", parent))
    for constraint in root.findall(".//{*}PrecedenceConstraint"):
        source, target = (
            get_attribute(constraint, endpoint) for endpoint in ("From", "To")
        )
        if source in tasks and target in tasks and parents[source] == parents[target]:
            successors["end", source].add(("start", target))

    reachable = {
        event: compute_distances(successors, successors[event])
        for event in list(successors)
    }
    blocked_events = {
        node for event, nodes in reachable.items() if event in nodes for node in nodes
    }
    jobs = [
        name for name in tasks if name not in parents.values() and not is_disabled(name)
    ]
    upstream = {
        job: {a for a in jobs if ("start", job) in reachable["end", a]} for job in jobs
    }
    for job in jobs:
        direct_deps = upstream[job].difference(
            *(upstream[other] for other in upstream[job])
        )
        path_prefix, tags = "{*}ObjectData/{*}ExecutePackageTask/{*}", (
            "PackageName",
            "Connection",
        )
        names = (tasks[job].findtext(path_prefix + tag, "").strip() for tag in tags)
        blocked = ("start", job) in blocked_events
        yield job, next(filter(None, names), None), (
            None if blocked else sorted(direct_deps)
        ), blocked


def assert_matches_model(spark, input_dir):
    expected, malformed = [], []
    for file in read_table_rows(input_dir, "package_files"):
        if file["file_name"].endswith(".dtsx"):
            try:
                jobs = extract_jobs(ElementTree.fromstring(file["file_text"]))
                expected += [
                    (file["project_id"], file["file_id"], *job) for job in jobs
                ]
            except ElementTree.ParseError:
                malformed.append((file["file_id"],))
    warehouse = Warehouse(spark)
    assert_rows(derive_workflows(spark, input_dir, warehouse.folder), expected)
    assert_rows(warehouse.table("skipped_packages").read().select("file_id"), malformed)
    return expected


def random_package(seed):
    rng = random.Random(seed)
    counter = itertools.count()

    def build_container_xml(depth):
        task_count = rng.choice([0, 0, 2, 4]) if depth else 5
        names = [f"t{next(counter) % 23}" for _ in range(task_count)]
        tasks = "".join(
            f'<Executable refId="{name}" Disabled="{rng.random() < 0.15}">'
            f"{build_container_xml(depth + 1) if depth < 2 else ''}</Executable>"
            for name in names
        )
        edges = "".join(
            f'<PrecedenceConstraint From="{a}" To="{b}"/>'
            for (i, a), (j, b) in itertools.product(
                enumerate([*names, "t0", "gone"]), repeat=2
            )
            if rng.random() < (0.5 if i < j < len(names) else 0.02)
        )
        constraints = f"<PrecedenceConstraints>{edges}</PrecedenceConstraints>"
        return f"<Executables>{tasks}</Executables>{constraints}"

    return f'<Executable refId="Package">{build_container_xml(0)}</Executable>'


def test_sample_packages_match_reference_model(spark, data_dir):
    assert any(
        depends_on for *_, depends_on, _ in assert_matches_model(spark, data_dir)
    )


def test_nested_disabled_duplicate_and_cyclic_tasks(spark, data_dir, tmp_path):
    documents = [*map(random_package, range(60)), "<Executable/>", "<Executable>"]
    rows = [
        {"file_id": file_id, "project_id": 1, "file_name": "a.dtsx", "file_text": text}
        for file_id, text in enumerate(documents)
    ]
    jobs = assert_matches_model(
        spark, write_tables(tmp_path, data_dir, package_files=rows)
    )
    assert {blocked for *_, blocked in jobs} == {True, False}
