"""Extract table and file names from references in packages and mapping sheets."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadwright.functions.scalars import (
    empty_to_null,
    first_matching_name,
    trim_white_space,
)

# File extensions for each format. Any other file is treated as delimited text.
FORMAT_EXTENSIONS = {
    "excel": (".xlsx", ".xls"),
    "csv": (".csv",),
    "parquet": (".parquet",),
}
DEFAULT_FORMAT = "delimited"

# SQL for a mapping row's source: its file, falling back to its table, or null if neither is set.
MAPPING_SOURCE = "coalesce(nullif(source_file, ''), nullif(source_table, ''))"


def table_name(open_rowset: Column | str, sql_command: Column | str) -> Column:
    """Return a component's table: its rowset, or else the first table its SQL command reads."""
    reference = F.coalesce(empty_to_null(open_rowset), empty_to_null(sql_command))
    unquoted = F.translate(trim_white_space(reference), "[]\"'", "")
    return F.coalesce(
        empty_to_null(F.regexp_extract(unquoted, r"(?iU)from\s+([^\s,]+)", 1)), unquoted
    )


def target_or_default(table: Column | str, flow_name: Column | str) -> Column:
    """Return a flow's target table, or a default derived from the flow name if it has none."""
    stem = F.translate(F.lower(flow_name), " -", "__")
    return F.coalesce(table, F.concat_ws("", stem, F.lit("_target")))


def connection_setting(connection_string: Column | str, key: str) -> Column:
    """Return the first non-empty value for `key` in a connection string, or null."""
    return empty_to_null(F.regexp_extract(connection_string, rf"\Q{key}\E=([^;]+)", 1))


def data_source_file(connection_string: Column | str) -> Column:
    """Return the basename of the 'Data Source' path in a connection string."""
    return path_basename(
        trim_white_space(connection_setting(connection_string, "Data Source"))
    )


def file_location(connection_string: Column | str) -> Column:
    """Return a file connection's 'Data Source' path, or the whole string if that key is absent."""
    has_data_source = F.contains(connection_string, F.lit("Data Source="))
    setting = connection_setting(connection_string, "Data Source")
    trimmed = trim_white_space(connection_string)
    return empty_to_null(
        F.when(has_data_source, trim_white_space(setting)).otherwise(trimmed)
    )


def path_basename(location: Column) -> Column:
    return F.regexp_replace(location, r"(?s)\A(.*\\|.*/)", "")


def jdbc_url(connection_string: Column | str) -> Column:
    """Build a JDBC URL from the server and database in a connection string."""
    server = F.coalesce(
        connection_setting(connection_string, "Data Source"), F.lit("localhost")
    )
    database = F.coalesce(
        connection_setting(connection_string, "Initial Catalog"), F.lit("master")
    )
    return F.format_string("jdbc:sqlserver://%s:1433;databaseName=%s", server, database)


def file_format(file_name: Column | str) -> Column:
    """Infer a file's format from its extension, ignoring case."""
    extension = F.lower(F.regexp_extract(file_name, r"\.[^.]*\z", 0))
    matches = {
        name: extension.isin(*extensions)
        for name, extensions in FORMAT_EXTENSIONS.items()
    }
    return first_matching_name(matches, DEFAULT_FORMAT)
