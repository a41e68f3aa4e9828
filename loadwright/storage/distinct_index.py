"""An exact distinct row count for a growing table, maintained incrementally from new rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loadwright.functions.identifiers import listed
from loadwright.storage.keyed import KeyedTable
from loadwright.storage.tables import SnapshotTable


class DistinctIndex:
    """An index of the distinct values of selected columns, stored in full and bucketed by hash.

    Replacing the table, rather than appending to it, starts a new index.
    """

    def __init__(self, table: SnapshotTable, columns: Sequence[str]):
        self._table, self._columns = table, columns
        self._seen = KeyedTable(
            table.spark, f"{table.path}.distinct/{table.loads[0]}", ["row"]
        )

    def count(self) -> int:
        """Index any pending loads and return the distinct row count."""
        loads = self._table.loads
        if not self._seen.exists():
            self._seen.open(
                self._rows(loads).distinct(), total="count(*)", loads=str(len(loads))
            )
        metrics = self._seen.measures
        if pending := loads[metrics["loads"] :]:
            total = f"count(*) + {metrics['total']}L"
            self._seen.update(
                self.unseen(pending), loads[-1], total=total, loads=str(len(loads))
            )
        return self._seen.measures["total"]

    def unseen(self, loads: Sequence[str]) -> DataFrame:
        """Return the distinct rows in `loads` not yet indexed. Only those loads are shuffled."""
        incoming_df = self._seen.deal(self._rows(loads).distinct())
        return incoming_df.join(
            self._seen.read_bucketed().hint("merge"), "row", "left_anti"
        )

    def _rows(self, loads: Sequence[str]) -> DataFrame:
        rows = self._table.read(set(loads).__contains__)
        return rows.selectExpr(f"struct({listed(self._columns)}) AS row")
