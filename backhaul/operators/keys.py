"""Look up a batch's keys in a large table, at a cost that scales with the batch rather than the table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, format_string, lit, struct

from backhaul.operators.relational import BROADCAST_BYTES, estimate_row_bytes
from backhaul.operators.sieve import BloomFilter

# Maximum number of keys to push down to the scan as an IN list.
LISTED_KEYS = 1000
# Hash table overhead per entry, in addition to the key's own bytes.
_BYTES_PER_ENTRY = 48


@dataclass(frozen=True)
class KeySet:
    """Distinct keys with precomputed statistics. Their size selects the lookup strategy but never affects results.

    - A few keys are pushed down to the scan as an IN list (`listed`). Parquet then skips every row group
      whose Bloom filter, dictionary or min/max statistics rule them all out.
    - Larger sets are broadcast if they fit the threshold (`small`), so the table is scanned between the
      minimum and maximum key but never shuffled.
    - Otherwise, a Bloom filter prefilters the table and the remaining rows go through a shuffle join.

    A key containing a null never matches.
    """

    rows: DataFrame
    count: int
    small: bool
    listed: bool
    scan_filter: Column

    @classmethod
    def of(cls, keys: DataFrame) -> KeySet:
        """Build a KeySet from keys whose first column is a string or integer. The keys are re-read for each lookup."""
        keys, first_field = keys.dropna(), keys.schema[0]
        column = col(first_field.name)

        def to_literal(value: Column) -> Column:
            hex_value = F.hex(value.cast("string"))
            return format_string(
                f"CAST(string(X'%s') AS {first_field.dataType.simpleString()})",
                hex_value,
            )

        stats = F.count("*"), F.sum(estimate_row_bytes(keys) + _BYTES_PER_ENTRY)
        count, size, min_key, max_key = keys.agg(
            *stats, to_literal(F.min(column)), to_literal(F.max(column))
        ).collect()[0]
        if not count:
            return cls(keys, 0, True, True, lit(False))
        if count > LISTED_KEYS or size > BROADCAST_BYTES // 32:
            return cls(
                keys,
                count,
                size <= BROADCAST_BYTES,
                False,
                column.between(expr(min_key), expr(max_key)),
            )
        values = sorted(
            {value for (value,) in keys.select(to_literal(column)).collect()}
        )
        return cls(
            keys,
            count,
            True,
            len(keys.columns) == 1,
            expr(f"`{first_field.name}` IN ({', '.join(values)})"),
        )

    def among(self, table: DataFrame) -> DataFrame:
        """Return the rows of `table` that match a key (left semi join)."""
        filtered = table.filter(self.scan_filter)
        join_keys = self.rows.columns
        if self.listed:
            return filtered
        if not self.small:
            filtered = BloomFilter.of(self.rows, struct(*join_keys), self.count).passed(
                filtered
            )
        return filtered.join(self.hinted(self.rows), join_keys, "left_semi")

    def others(self, table: DataFrame) -> DataFrame:
        """Return the rows of `table` that match no key (left anti join)."""
        if self.listed:
            return table.filter(~self.scan_filter.eqNullSafe(True))
        return table.join(self.hinted(self.rows), self.rows.columns, "left_anti")

    def hinted(self, lookup: DataFrame) -> DataFrame:
        """Add a broadcast or sort-merge join hint, depending on the size of the key set.

        `lookup` must be narrow and have at most one row per key.
        """
        return lookup.hint("broadcast" if self.small else "merge")
