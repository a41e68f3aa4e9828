"""Writers for files that other tools can read losslessly. The output folder must not exist yet."""

from pyspark.sql import DataFrame


def write_csv(rows: DataFrame, path: str, separator: str = ",") -> None:
    """Write UTF-8 CSV with a header and RFC 4180 quoting. Null and '' both become empty fields."""
    rows.write.csv(
        path,
        sep=separator,
        header=True,
        escape='"',
        emptyValue="",
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_json(rows: DataFrame, path: str) -> None:
    """Write one JSON object per line, including null fields."""
    rows.write.json(path, ignoreNullFields=False)


def write_parquet(rows: DataFrame, path: str) -> None:
    rows.write.parquet(path)
