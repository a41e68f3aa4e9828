"""The landing zone, where sites deliver files as `<load_date>/<site>/<file_name>`.

Feeds that share the folder are identified by file name; a feed may instead have its own
subfolder. A numbered parent folder gives a file its `file_id`, so a site can deliver the same
file name twice for one load date.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.scalars import empty_to_null, first_matching_name
from loadwright.sources.files import PATH, FileSet, decoded_path
from loadwright.storage import filesystem

FEED_FILES = {
    "sales": "Sales.csv",
    "geography": "Geography.txt",
    "employees": "Employees.xlsx",
    "web": "web_orders.csv",
    "dealer": "dealer orders.*",
    "xml": "orders.xml",
}

_DATE_FOLDER_GLOB = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"
_DELIVERY_PATH_PATTERN = r"\A(?:([^/]+)/)??(\d{4}-\d\d-\d\d)/([^/]+)/(?:(-?\d+)/)?"


@dataclass(frozen=True)
class Landing:
    spark: SparkSession
    folder: str

    def locate(self, feed: str) -> tuple[str, str]:
        """Return the parent of a feed's date folders and the glob for its file names."""
        feed_folder = f"{self.folder}/{feed}"
        if filesystem.exists(self.spark, feed_folder):
            return feed_folder, "*"
        return self.folder, FEED_FILES[feed]

    def files(self, feed: str, load_date: date | None = None) -> FileSet:
        """Return a feed's files for `load_date`, or for all dates if it is omitted."""
        folder, pattern = self.locate(feed)
        return FileSet.under(
            self.spark, f"{folder}/{load_date}" if load_date else folder, pattern
        )

    def nights(self, feed: str) -> list[date]:
        """Return the load dates with a folder at the feed's location, regardless of contents."""
        names = filesystem.list_names(
            self.spark, self.locate(feed)[0], _DATE_FOLDER_GLOB
        )
        return [date.fromisoformat(name) for name in names]


def delivery_dates(files: FileSet) -> list[date]:
    """Return the sorted load dates on which files were delivered, even if they contain no rows."""
    dates_df = with_delivery_columns(files.addresses().select(decoded_path())).select(
        "load_date"
    )
    return sorted(load_date for (load_date,) in dates_df.dropna().distinct().collect())


def parse_delivery_path(spark: SparkSession, path: str) -> list[Column]:
    """Extract `file_id`, `load_date`, `site`, `feed` and `file_name` from a relative landing path.

    Values that cannot be derived from the path are null.
    """
    name = F.substring_index(path, "/", -1)
    feed_folder, load_date, site, file_id = (
        empty_to_null(F.regexp_extract(path, _DELIVERY_PATH_PATTERN, group))
        for group in range(1, 5)
    )
    patterns = {
        feed: filesystem.glob_to_regex(spark, glob) for feed, glob in FEED_FILES.items()
    }
    feed_from_name = first_matching_name(
        {feed: name.rlike(rf"\A{regex}\z") for feed, regex in patterns.items()}
    )
    return [
        file_id.try_cast("bigint").alias("file_id"),
        load_date.try_cast("date").alias("load_date"),
        site.alias("site"),
        F.coalesce(feed_folder, feed_from_name).alias("feed"),
        name.alias("file_name"),
    ]


def _path_part(from_end: int) -> str:
    return f"substring_index(substring_index({PATH}, '/', -{from_end}), '/', 1)"


_IS_NUMBERED = (
    f"{_path_part(3)} NOT LIKE '____-__-__' AND {_path_part(4)} LIKE '____-__-__'"
)


def with_delivery_columns(df: DataFrame) -> DataFrame:
    """Replace `_path` with the `file_id` and `load_date` parsed from it."""
    return df.selectExpr(
        f"try_cast(if({_IS_NUMBERED}, {_path_part(2)}, NULL) AS bigint) AS file_id",
        f"try_cast(if({_IS_NUMBERED}, {_path_part(4)}, {_path_part(3)}) AS date) AS load_date",
        f"* EXCEPT ({PATH})",
    )


def source_file() -> Column:
    """Return `<load_date>/<site>/<file_name>` for the file at `_path`."""
    without_file_id = (
        f"concat_ws('/', {_path_part(4)}, {_path_part(3)}, {_path_part(1)})"
    )
    return F.expr(
        f"if({_IS_NUMBERED}, {without_file_id}, substring_index({PATH}, '/', -3))"
    )
