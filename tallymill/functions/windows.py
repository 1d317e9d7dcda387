"""Window specifications for cumulative aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec


def cumulative_window(
    partition_cols: Sequence[Column | str], *order_cols: Column | str
) -> WindowSpec:
    """Return a window from the partition start through the current row, excluding later ties."""
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def preceding_rows_window(
    partition_cols: Sequence[Column | str], *order_cols: Column | str
) -> WindowSpec:
    """Return a window over all rows in the partition before the current row."""
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
