"""Count nulls, duplicates and orphans across multiple key columns in a single shuffle."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from marketloom.functions import alias_expressions
from marketloom.operators.reports import union_all


class KeyColumn(NamedTuple):
    table: str
    column: str


class KeyFrequencies:
    """Per-column value frequencies for groups of related key columns.

    A group is a parent key and the foreign keys that reference it. Unioning a group's columns and counting
    by value supports all uniqueness, not-null and referential integrity checks without a join. Counts are
    partially aggregated before the shuffle, so skewed keys add no extra cost.

    ``counts`` has one row per group and value. The methods return SQL aggregate expressions over it.
    """

    def __init__(
        self, tables: Mapping[str, DataFrame], groups: Sequence[Sequence[KeyColumn]]
    ):
        self._places = {
            key: (group, slot)
            for group, keys in enumerate(groups)
            for slot, key in enumerate(keys)
        }
        values_df = union_all(
            tables[key.table].selectExpr(
                f"{group} AS grp",
                f"{slot} AS slot",
                f"CAST({key.column} AS string) AS value",
            )
            for key, (group, slot) in self._places.items()
        )
        count_exprs = {
            f"rows_{slot}": f"count_if(slot = {slot})"
            for slot in range(max(map(len, groups)))
        }
        self.counts = values_df.groupBy("grp", "value").agg(
            *alias_expressions(**count_exprs)
        )

    def all_rows(self, key: KeyColumn) -> str:
        return self._rows(key, "true")

    def null_rows(self, key: KeyColumn) -> str:
        return self._rows(key, "value IS NULL")

    def filled_rows(self, key: KeyColumn) -> str:
        return self._rows(key, "value IS NOT NULL")

    def repeated_values(self, key: KeyColumn) -> str:
        return self._values(key, f"{self._count(key)} > 1")

    def orphan_rows(self, key: KeyColumn, parent: KeyColumn) -> str:
        return self._rows(key, f"value IS NOT NULL AND {self._count(parent)} = 0")

    def orphan_values(self, key: KeyColumn, parent: KeyColumn) -> str:
        return self._values(
            key, f"{self._count(key)} > 0 AND {self._count(parent)} = 0"
        )

    def _count(self, key: KeyColumn) -> str:
        return f"rows_{self._places[key][1]}"

    def _rows(self, key: KeyColumn, condition: str) -> str:
        return f"coalesce(sum(IF(grp = {self._places[key][0]} AND {condition}, {self._count(key)}, 0)), 0)"

    def _values(self, key: KeyColumn, condition: str) -> str:
        return f"count_if(grp = {self._places[key][0]} AND value IS NOT NULL AND {condition})"


def group_related_columns(
    relationships: Sequence[tuple[KeyColumn, KeyColumn | None]],
) -> list[list[KeyColumn]]:
    """Merge ``(column, parent or None)`` pairs into connected components, so compared columns share a group."""
    groups: list[set[KeyColumn]] = []
    for pair in relationships:
        columns = set(filter(None, pair))
        overlapping = [group for group in groups if group & columns]
        groups = [group for group in groups if group not in overlapping] + [
            columns.union(*overlapping)
        ]
    return [sorted(group) for group in groups]
