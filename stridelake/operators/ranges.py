"""Range filters for data skipping: read only the part of a sorted table that new rows can affect."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fall back to a full table scan when the new rows occupy more buckets than this.
MAX_CHUNKS = 2**14

_MAX_RANGES = 64


@dataclass(frozen=True)
class ValueRanges:
    """Inclusive ranges that cover all of a column's values, and usually little else. No range contains null."""

    ranges: list[tuple[int, int]]

    @classmethod
    def of(
        cls, df: DataFrame, value_col: Column | str, chunk_bits: int = 0
    ) -> ValueRanges:
        """Build ranges from the non-empty buckets of ``2 ** chunk_bits`` values, merging across all but the widest gaps."""
        buckets_df = df.select(F.shiftright(value_col, chunk_bits)).dropna().distinct()
        buckets = [bucket for (bucket,) in buckets_df.orderBy(1).take(MAX_CHUNKS + 1)]
        if len(buckets) > MAX_CHUNKS:
            return cls([(-(2**63), 2**63 - 1)])
        gaps = sorted((buckets[i] - buckets[i - 1], i) for i in range(1, len(buckets)))
        split_indices = sorted(i for gap, i in gaps[1 - _MAX_RANGES :] if gap > 1)
        spans = (
            zip([0, *split_indices], [*split_indices, len(buckets)]) if buckets else []
        )
        return cls(
            [
                (buckets[start] << chunk_bits, (buckets[end - 1] + 1 << chunk_bits) - 1)
                for start, end in spans
            ]
        )

    def holds(self, column: str, or_null: bool = False) -> Column:
        """Return a pushdown predicate that lets a Parquet scan skip files and pages outside the ranges."""
        predicates = [
            f"`{column}` >= {low}L AND `{column}` <= {high}L"
            for low, high in self.ranges
        ]
        if or_null:
            predicates.append(f"`{column}` IS NULL")
        # Whole-stage codegen would put all predicates into one method, too long for the JVM to compile.
        # The no-op lambda excludes the filter from codegen, while the ranges are still pushed down to the scan.
        return F.expr(" OR ".join(predicates) or "false") & F.expr(
            f"exists(array(`{column}`), each -> true)"
        )
