"""Running totals over arbitrarily large groups, for DataFrames with any schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselake.operators.ordered import OrderedGroups

SLICE_ROWS = 100


def with_exclusive_running_total(
    rows: DataFrame,
    name: str,
    amount: Column,
    order: Column,
    within: Column | None = None,
) -> DataFrame:
    """Add or overwrite column `name` with the sum of `amount` over the group's preceding rows.

    Large groups are split into slices and processed in parallel. `rows` is scanned twice.
    """
    nested = rows.select(
        (F.lit(0) if within is None else within).alias("group"),
        order.alias("order"),
        amount.alias("amount"),
        F.struct("*").withField(name, F.lit(0)).alias("row"),
    )
    groups = OrderedGroups.of(nested, ["group"], ["order"], slice_rows=SLICE_ROWS)
    totals = groups.with_running_total("total", F.col("amount")).result()
    row = F.col("row").withField(name, F.col("total") - F.col("amount"))
    return totals.select(row.alias("row")).select("row.*")
