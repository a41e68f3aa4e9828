"""Flatten packages into workflows for orchestrators that do not support nested containers.

Each task is modelled as a start event and an end event. A task starts after its container has
started and its predecessors have ended, and ends before its container does. A *job* is a leaf task
that is not disabled, either directly or through a container. Job B depends on job A if the event
graph has a path from A's end to B's start.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.estate import packages
from loadwright.estate.package_format import ParseDepth
from loadwright.graphs.levels import topological_levels
from loadwright.graphs.paths import shortest_paths, transitive_reduction
from loadwright.operators.columns import union_all
from loadwright.session import run_together
from loadwright.storage.scratch import materialize
from loadwright.storage.warehouse import Warehouse

_FILE_KEYS = ["file_id"]
_TASK_KEYS = ["file_id", "task_no"]


def derive_workflows(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Overwrite the `workflows` table and record unreadable packages in `skipped_packages`."""
    parsed = materialize(packages.read_files(spark, data_dir, ParseDepth.TASKS))
    target = Warehouse(spark, warehouse)
    skipped = target.table("skipped_packages")
    skipped.replace(packages.malformed_files(parsed.filter(packages.IS_PACKAGE)))
    if skipped.measures["row_count"]:
        target.report("skipped_packages", skipped.measures, logging.WARNING)
    return target.table("workflows").replace(build_workflow_table(parsed))


def build_workflow_table(parsed: DataFrame) -> DataFrame:
    """Return one row per job, with the package it calls, if any, and the jobs it `depends_on`.

    Transitive dependencies are omitted. A job in or downstream of a cycle can never start, so it
    is marked `blocked` and its `depends_on` is null.
    """
    tasks = materialize(packages.distinct_tasks(parsed))
    containers = tasks.selectExpr(
        "file_id", "ref_id AS parent_ref_id", "task_no AS src"
    )
    hierarchy = tasks.filter("depth > 1").join(containers, ["file_id", "parent_ref_id"])
    hierarchy = hierarchy.selectExpr("file_id", "src", "task_no AS dst")
    precedence = packages.sibling_constraints(parsed, tasks)
    dfs = _find_jobs(tasks, hierarchy), _event_edges(tasks, hierarchy, precedence)
    jobs, events = run_together(
        parsed.sparkSession, (partial(materialize, df) for df in dfs)
    )

    blocked = topological_levels(events, _FILE_KEYS).filter(
        "level IS NULL AND node % 2 = 0"
    )
    blocked = blocked.selectExpr(
        "file_id", "int(node DIV 2) AS task_no", "true AS blocked"
    )
    jobs = materialize(
        jobs.join(blocked, _TASK_KEYS, "left").fillna({"blocked": False})
    )
    deps = transitive_reduction(_job_dependencies(events, jobs), _FILE_KEYS)
    upstream = deps.join(
        jobs.selectExpr("file_id", "task_no AS src", "ref_id"), ["file_id", "src"]
    )
    dependency_lists = upstream.groupBy("file_id", F.expr("dst AS task_no")).agg(
        F.expr("sort_array(collect_list(ref_id)) AS depends_on")
    )
    return jobs.join(dependency_lists, _TASK_KEYS, "left").selectExpr(
        *("project_id", "file_id", "ref_id", "called_name"),
        "if(blocked, NULL, nvl(depends_on, array())) AS depends_on",
        "blocked",
    )


def _find_jobs(tasks: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Return the enabled leaf tasks.

    A virtual root above all disabled tasks lets a single traversal find all their descendants.
    """
    root_edges = tasks.filter("is_disabled").selectExpr(
        "file_id", "-1 AS src", "task_no AS dst"
    )
    disabled = shortest_paths(hierarchy.union(root_edges), _FILE_KEYS, starts="src < 0")
    excluded = disabled.select("file_id", "dst").union(
        hierarchy.select("file_id", "src")
    )
    return tasks.join(excluded.toDF(*_TASK_KEYS), _TASK_KEYS, "left_anti")


def _event_edges(
    tasks: DataFrame, hierarchy: DataFrame, precedence: DataFrame
) -> DataFrame:
    """Build happens-before edges between events. Task n starts at event 2n and ends at 2n + 1."""
    containment_sql = (
        "stack(2, 2 * src, 2 * dst, 2 * dst + 1, 2 * src + 1) AS (src, dst)"
    )
    return union_all(
        [
            tasks.selectExpr("file_id", "2 * task_no AS src", "2 * task_no + 1 AS dst"),
            hierarchy.selectExpr("file_id", containment_sql),
            precedence.selectExpr("file_id", "2 * src + 1 AS src", "2 * dst AS dst"),
        ]
    )


def _job_dependencies(events: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return job pairs where the end of `src` reaches the start of `dst` with no job in between."""
    start_and_end = "posexplode(array(2 * task_no, 2 * task_no + 1)) AS (is_end, src)"
    job_events = jobs.selectExpr("file_id", start_and_end)
    edges = events.join(job_events, ["file_id", "src"], "left").filter(
        "NOT is_end <=> 0"
    )
    paths = shortest_paths(materialize(edges), _FILE_KEYS, starts="is_end = 1").filter(
        "dst % 2 = 0"
    )
    pairs = paths.selectExpr(
        "file_id", "int(src DIV 2) AS src", "int(dst DIV 2) AS task_no"
    )
    deps = pairs.join(jobs.filter("NOT blocked"), _TASK_KEYS, "left_semi")
    return deps.selectExpr("file_id", "src", "task_no AS dst")
