"""Data flow component classes supported for migration."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadwright.functions.scalars import first_matching_name

# Supported component classes by role. Class ids have the form `<vendor>.<class name>`.
SUPPORTED_CLASSES = {
    "source": (
        "OLEDBSource",
        "ExcelSource",
        "FlatFileSource",
        "XMLSource",
        "SqlServerCompactSource",
    ),
    "destination": ("OLEDBDestination", "SqlServerDestination", "FlatFileDestination"),
    "transform": (
        "DerivedColumn",
        "ConditionalSplit",
        "Lookup",
        "Aggregate",
        "DataConversion",
        "DataConvert",
        "Sort",
        "UnionAll",
        "Merge",
    ),
}
OTHER_ROLE = "other"

# Match on the class id suffix only, so lineage also covers third-party components.
IS_SOURCE = "endswith(class_id, 'Source')"
IS_DESTINATION = "endswith(class_id, 'Destination')"
IS_DERIVATION = "endswith(class_id, 'DerivedColumn')"
IS_CONVERSION = (
    "(endswith(class_id, 'DataConvert') OR endswith(class_id, 'DataConversion'))"
)
IS_LOOKUP = "endswith(class_id, 'Lookup')"
OPENS_FILE = (
    "(substring_index(class_id, '.', -1) RLIKE '^(FlatFile|RawFile|Excel|XML)')"
)


def role() -> Column:
    """Derive the component's role from the `class_id` column."""
    class_name = F.substring_index("class_id", ".", -1)
    conditions = {
        label: class_name.isin(*classes) for label, classes in SUPPORTED_CLASSES.items()
    }
    return first_matching_name(conditions, default=OTHER_ROLE)


def describe_transformation(
    expression: Column, data_type: Column, lookup_table: Column
) -> Column:
    """Describe a column's derivation, conversion or lookup based on `class_id`; null otherwise."""
    empty_string = F.lit("")
    return (
        F.when(F.expr(IS_DERIVATION), F.coalesce(expression, empty_string))
        .when(F.expr(IS_CONVERSION), F.concat_ws("", F.lit("Convert to "), data_type))
        .when(F.expr(IS_LOOKUP), F.concat_ws("", F.lit("Lookup: "), lookup_table))
    )
