"""Catalog the external dependencies of packages: SQL statements, flat files and target tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.estate import classes, packages
from loadwright.estate.package_format import ParseDepth
from loadwright.estate.packages import IS_CONNECTION_FILE, IS_PACKAGE
from loadwright.functions.data_types import safe_type
from loadwright.functions.names import file_location
from loadwright.functions.parsing import parse_integer
from loadwright.functions.scalars import empty_to_null, null_to_empty, trim_white_space
from loadwright.storage.warehouse import Warehouse

# Patterns for the SQL keywords that precede a table name, and for the table name itself.
_WRITE_CLAUSE_PATTERN = (
    r"\A\s*(?:TRUNCATE\s+TABLE|DELETE\s+FROM|INSERT\s+INTO|MERGE\s+INTO|UPDATE)"
)
_FROM_CLAUSE_PATTERN = r"(?<!\S)FROM"
_NEXT_TOKEN_PATTERN = r"\s+([^\s,;()]*)"


def catalog_sql_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per task or component SQL text, with its `verb` and referenced table."""
    task_sql = "array(struct('task' AS origin, ref_id, sql_statement AS sql_text))"
    command = "try_element_at(filter(c.properties, each -> each.name = 'SqlCommand'), -1).text"
    statement = f"struct('component' AS origin, c.ref_id, {command} AS sql_text)"
    component_sql = f"transform(components, c -> {statement})"
    tasks = packages.tasks(packages.read_files(spark, data_dir, ParseDepth.COMPONENTS))
    all_sql = f"concat({task_sql}, if({packages.IS_FLOW}, {component_sql}, array()))"
    statements = tasks.selectExpr(
        "project_id", "file_id", f"inline({all_sql})"
    ).withColumns(
        {"ref_id": null_to_empty("ref_id"), "sql_text": trim_white_space("sql_text")}
    )

    def extract_token_after(clause_pattern: str) -> Column:
        unquoted_sql = F.translate("sql_text", "[]\"'", "")
        return F.regexp_extract(
            unquoted_sql, f"(?iU){clause_pattern}{_NEXT_TOKEN_PATTERN}", 1
        )

    verb = F.upper(F.regexp_extract("sql_text", r"\A[A-Za-z]+", 0))
    table = F.when(
        verb == "SELECT", extract_token_after(_FROM_CLAUSE_PATTERN)
    ).otherwise(extract_token_after(_WRITE_CLAUSE_PATTERN))
    return statements.filter("sql_text != ''").withColumns(
        {"verb": empty_to_null(verb), "table_name": empty_to_null(table)}
    )


def catalog_flat_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per column of each flat-file connection, or one row if it declares none."""
    parsed = packages.read_files(spark, data_dir, ParseDepth.SETTINGS)
    connections_expr = f"inline(if({IS_PACKAGE}, connections, root_as_connection))"
    files = parsed.filter(f"{IS_PACKAGE} OR {IS_CONNECTION_FILE}")
    connections = files.selectExpr("project_id", "file_id", connections_expr).filter(
        "creation_name = 'FLATFILE'"
    )
    with_layout = connections.withColumn("layout", F.get("layouts", 0))
    return with_layout.selectExpr(
        "*", "posexplode_outer(layout.columns) AS (place, column)"
    ).select(
        "project_id",
        "file_id",
        empty_to_null("name").alias("connection_name"),
        file_location("connection_string").alias("file_path"),
        empty_to_null("layout.format").alias("file_format"),
        parse_integer(F.col("layout.code_page")).alias("code_page"),
        F.nullif(_unescape("layout.qualifier"), F.lit("<none>")).alias(
            "text_qualifier"
        ),
        F.expr("layout.has_header <=> 'True' AS has_header"),
        F.expr("place + 1 AS ordinal"),
        empty_to_null("column.name").alias("column_name"),
        _unescape("column.delimiter").alias("column_delimiter"),
        parse_integer(F.col("column.max_width")).alias("max_width"),
        parse_integer(F.col("column.data_type")).alias("type_code"),
    )


def derive_target_schemas(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write and return the database table columns declared by each project's destinations.

    Multiple `data_types` indicate a type conflict between packages. A `mapped_count` of 0 means the
    column is unmapped, and `may_truncate` means a longer input column maps to it. Packages that
    fail to parse are listed in `malformed_packages`.
    """
    files = packages.read_file_table(spark, data_dir).filter(IS_PACKAGE)
    components = packages.components(packages.parse_files(files, ParseDepth.COLUMNS))
    destinations = components.filter(
        f"{classes.IS_DESTINATION} AND NOT {classes.OPENS_FILE}"
    )
    table = F.lower(packages.component_table_name()).alias("table_name")
    ports = destinations.select("project_id", table, F.explode("inputs").alias("port"))
    input_lengths = (
        "filter(port.columns, c -> c.external_id = target.ref_id).length AS fed_lengths"
    )
    targets_expr = (
        f"inline(transform(port.external, target -> struct(target, {input_lengths})))"
    )
    declarations = ports.selectExpr("project_id", "table_name", targets_expr)
    declarations = declarations.withColumn("column_name", F.lower("target.name"))

    target_length = parse_integer(F.col("target.length"))
    may_truncate = (
        F.array_max(F.transform("fed_lengths", lambda text: parse_integer(text)))
        > target_length
    )
    valid_declarations = declarations.filter("table_name != '' AND column_name != ''")
    target_schemas = valid_declarations.groupBy(
        "project_id", "table_name", "column_name"
    ).agg(
        F.expr("count(*) AS declarations"),
        F.expr("count_if(size(fed_lengths) > 0) AS mapped_count"),
        F.sort_array(F.collect_set(safe_type("target.data_type"))).alias("data_types"),
        F.max(target_length).alias("max_length"),
        F.max(parse_integer(F.col("target.precision"))).alias("num_precision"),
        F.max(parse_integer(F.col("target.scale"))).alias("num_scale"),
        F.bool_or(may_truncate.eqNullSafe(True)).alias("may_truncate"),
    )
    target = Warehouse(spark, warehouse)
    malformed = packages.malformed_files(
        packages.parse_files(files, ParseDepth.NOTHING)
    )
    target.table("malformed_packages").replace(malformed)
    return target.table("target_schemas").replace(target_schemas)


def _unescape(col_name: str) -> Column:
    """Decode `_xHHHH_` hexadecimal code point escapes, returning null for an empty string."""
    tokens = f"regexp_extract_all({col_name}, '(?s)_x[0-9A-Fa-f]{{4}}_|.', 0)"
    decoded_char = (
        "if(length(piece) = 7, decode(unhex(substr(piece, 3, 4)), 'UTF-16BE'), piece)"
    )
    non_surrogate_char = f"if(piece RLIKE '(?i)^_xD[89A-F]', '\\uFFFD', {decoded_char})"
    return F.expr(
        f"nullif(array_join(transform({tokens}, piece -> {non_surrogate_char}), ''), '')"
    )
