"""Map the column types declared in packages to target platform types."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadwright.functions.scalars import first_matching_name, trim_white_space

# Package type names, keyed by target type.
EXACT_TYPE_NAMES = {
    "String": ("wstr", "str"),
    "Integer": ("i4",),
    "Long": ("i8", "ui4"),
    "Short": ("i2", "ui2"),
    "Byte": ("i1", "ui1"),
    "Double": ("r8",),
    "Float": ("r4",),
    "Boolean": ("bool",),
    "Timestamp": ("dt", "dbtimestamp"),
    "Date": ("date",),
    "Decimal": ("cy", "decimal", "numeric"),
    "Binary": ("bytes",),
}

# Fallback for names with no exact match: the first matching substring determines the type.
TYPE_NAME_SUBSTRINGS = {
    "String": ("str",),
    "Integer": ("i4", "int"),
    "Double": ("r8", "float", "double"),
    "Boolean": ("bool",),
    "Timestamp": ("dt", "timestamp"),
}

# Overrides for lossy mappings: Spark integers are signed, and dbdate would default to String.
SAFE_TYPE_OVERRIDES = {"Short": "ui1", "Integer": "ui2", "Date": "dbdate"}


def target_type(package_type: Column | str) -> Column:
    """Return the conventional target type for a package type, defaulting to String."""
    name = F.lower(trim_white_space(package_type))
    exact = {target: name.isin(*names) for target, names in EXACT_TYPE_NAMES.items()}
    partial = {
        target: name.rlike("|".join(parts))
        for target, parts in TYPE_NAME_SUBSTRINGS.items()
    }
    return F.coalesce(
        first_matching_name(exact), first_matching_name(partial, "String")
    )


def safe_type(package_type: Column | str) -> Column:
    """Like `target_type`, but wide enough for every value of the package type."""
    name = F.lower(trim_white_space(package_type))
    override = first_matching_name(
        {target: name == lossy for target, lossy in SAFE_TYPE_OVERRIDES.items()}
    )
    return F.coalesce(override, target_type(package_type))
