"""Validate column mappings and flag those that need manual review before a load.

An *issue* makes a mapping unusable or probably wrong. A *warning* marks something that may need
rework. Keywords match as case-insensitive substrings, so a column called Holiday counts as an id.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadwright.estate.sheets import MAPPING_FIELDS
from loadwright.functions.identifiers import text_literal
from loadwright.functions.names import MAPPING_SOURCE
from loadwright.functions.scalars import all_matching_names
from loadwright.operators.columns import conform_to_schema
from loadwright.sources.delimited import read_by_header
from loadwright.sources.files import FAULT, PATH, FileSet
from loadwright.sources.tables import read_table
from loadwright.storage.scratch import materialize
from loadwright.storage.warehouse import Warehouse

REQUIRED_FIELDS = ("source_column", "target_table", "target_column", "data_type")

# Maps each issue to the keywords to look for in a source column name and the data types
# expected for a matching column.
TYPE_HINTS = {
    "temporal_type": (
        ("date", "time", "created", "modified", "updated"),
        ("timestamp", "date"),
    ),
    "id_type": (("id", "_key", "key_"), ("integer", "long", "string")),
    "amount_type": (
        ("amount", "price", "cost", "value", "total"),
        ("double", "decimal", "float"),
    ),
}

# Functions whose arguments or semantics differ between SQL dialects, and ones that need replacing.
COMPLEX_FUNCTIONS = ("substring", "datepart", "cast", "convert", "isnull", "coalesce")
LEGACY_FUNCTIONS = (
    "newid()",
    "getdate()",
    "sysdatetime()",
    "user_name()",
    "suser_name()",
)

# SQL keywords to avoid as column names.
RESERVED_WORDS = """
    select from where group order having union join inner outer left right on as distinct all
    and or not in exists between like is null true false case when then else end
""".split()

MAX_NAME_LENGTH = 100
MAX_WARNINGS_WITHOUT_REVIEW = 2

_SHEET_GLOB = "*.[cC][sS][vV]"


class Check(NamedTuple):
    condition: str
    message: str


def _matches(column: str, pattern: str) -> str:
    return f"lower({column}) RLIKE {text_literal(pattern)}"


def _is_one_of(column: str, values: Sequence[str]) -> str:
    return f"lower({column}) IN ({', '.join(map(text_literal, values))})"


ISSUES = {
    "missing_source": Check(
        f"{MAPPING_SOURCE} IS NULL", "Name a source table or a source file"
    ),
    **{
        f"missing_{field}": Check(f"nvl({field}, '') = ''", f"Fill in {field}")
        for field in REQUIRED_FIELDS
    },
    **{
        issue: Check(
            f"{_matches('source_column', '|'.join(keywords))}"
            f" AND NOT {_is_one_of('data_type', ['', *types])}",
            f"The source column's name suggests one of these types: {', '.join(types)}",
        )
        for issue, (keywords, types) in TYPE_HINTS.items()
    },
}

WARNINGS = {
    "complex_rule": Check(
        _matches(
            "transformation_rule",
            rf"(?U)case\s+when|({'|'.join(COMPLEX_FUNCTIONS)})\s*\(",
        ),
        "Check that the rule means the same in Spark SQL",
    ),
    **{
        function: Check(
            f"contains(lower(transformation_rule), '{function}')",
            f"Replace {function} with its Spark SQL counterpart",
        )
        for function in LEGACY_FUNCTIONS
    },
    "reserved_word": Check(
        _is_one_of("target_column", RESERVED_WORDS),
        "The target column is named like a keyword",
    ),
    "special_characters": Check(
        "target_column RLIKE '[^A-Za-z0-9_]'",
        "The target column's name will need quoting",
    ),
    "long_name": Check(
        f"length(target_column) > {MAX_NAME_LENGTH}",
        f"The target column's name has over {MAX_NAME_LENGTH} characters",
    ),
    "derived_without_rule": Check(
        "is_derived AND nvl(transformation_rule, '') = ''",
        "Give the rule that derives the column",
    ),
}


def with_findings(mappings: DataFrame) -> DataFrame:
    """Add the `issues`, `warnings` and `requires_review` columns to the mappings."""
    finding_columns = {
        column: all_matching_names(
            {name: check.condition for name, check in checks.items()}
        )
        for column, checks in (("issues", ISSUES), ("warnings", WARNINGS))
    }
    review_sql = f"size(issues) > 0 OR size(warnings) > {MAX_WARNINGS_WITHOUT_REVIEW}"
    return mappings.withColumns(finding_columns).withColumn(
        "requires_review", F.expr(review_sql)
    )


def filter_flagged(findings: DataFrame, issues_only: bool = False) -> DataFrame:
    """Keep the mappings with any finding, or only those with an issue if `issues_only` is set."""
    return findings.filter(
        "size(issues) > 0" if issues_only else "size(issues || warnings) > 0"
    )


def summarize_findings(findings: DataFrame) -> DataFrame:
    """Aggregate the output of `with_findings` by project, including projects with no findings."""
    return findings.groupBy("project_id").agg(
        F.expr("count(*) AS mappings"),
        F.expr("sum(size(issues)) AS issues"),
        F.expr("sum(size(warnings)) AS warnings"),
        F.expr("count_if(size(issues) > 0) AS mappings_with_issues"),
        F.expr("count_if(size(issues || warnings) > 0) AS mappings_with_findings"),
        F.expr("count_if(requires_review) AS mappings_to_review"),
    )


def read_sheets(spark: SparkSession, folder: str, id_type: str = "string") -> DataFrame:
    """Read CSV sheets from a folder or export, matching columns by header. All are optional."""
    raw_df = read_by_header(FileSet.of(spark, folder, _SHEET_GLOB))
    if unreadable := raw_df.filter(f"{FAULT} IS NOT NULL").first():
        raise ValueError(f"sheets must be UTF-8, which {unreadable[PATH]} is not")
    schema = StructType.fromDDL(
        f"mapping_id {id_type}, project_id {id_type}, {MAPPING_FIELDS}"
    )
    return conform_to_schema(raw_df, schema, lenient=True)


def validate_sheets(
    spark: SparkSession, folder: str, report: str | None = None, id_type: str = "string"
) -> DataFrame:
    """Validate a folder of CSV sheets, write `findings` and `summary`, and return the summary.

    `id_type` is the SQL type of the sheets' `mapping_id` and `project_id`.
    """
    findings = materialize(with_findings(read_sheets(spark, folder, id_type)))
    output = Warehouse(spark, report)
    output.table("findings").replace(filter_flagged(findings))
    return output.table("summary").replace(summarize_findings(findings))


def mapping_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per issue for each mapping in `mapping_rows`."""
    return _list_findings(read_table(spark, data_dir, "mapping_rows"), ISSUES, "issue")


def mapping_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per warning for each mapping in `mapping_rows`."""
    return _list_findings(
        read_table(spark, data_dir, "mapping_rows"), WARNINGS, "warning"
    )


def _list_findings(
    mappings: DataFrame, checks: Mapping[str, Check], kind: str
) -> DataFrame:
    stack_args = ", ".join(
        f"if({check.condition}, {text_literal(name)}, NULL), {text_literal(check.message)}"
        for name, check in checks.items()
    )
    stack_sql = f"stack({len(checks)}, {stack_args}) AS ({kind}, message)"
    return mappings.selectExpr("mapping_id", "project_id", stack_sql).filter(
        f"{kind} IS NOT NULL"
    )
