"""Exact quantiles for groups of any size.

Avoids sorting entire groups by using a histogram to locate the bin that contains each target rank. These bins are
refined until each fits in one task. A final pass counts and ranks only the values in the target bins.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from airledger.operators.joins import salted_join
from airledger.sources.scratch import Scratch

MOST_VALUES_RANKED = 100_000

_BIN_AGGREGATES = ("min(value) AS low", "max(value) AS high", "count(*) AS size")

# Halve the values so their range can't overflow. The maximum gets its own bin, so every pass makes progress.
_SUB_BIN_EXPR = "if(value = high, -1, floor(4096 * try_divide(value / 2 - low / 2, high / 2 - low / 2)))"


def compute_distribution(
    rows: DataFrame, by: Sequence[str], value: str, bin_width: float, **percentiles: int
) -> DataFrame:
    """Compute each group's value count ``n``, its ``mean``, and one exact quantile per keyword argument.

    A quantile is the value at rank ``ceil(n * percentile / 100)``. Null values are ignored, the rest must be finite,
    and the ``by`` columns must be non-null. ``bin_width`` sets the initial bins and affects only the number of passes.
    """
    values = rows.select(*by, F.col(value).alias("value")).filter("value IS NOT NULL")
    ranks = {
        name: f"(n * {percentile:d} + 99) div 100"
        for name, percentile in percentiles.items()
    }
    contains_target_rank = " OR ".join(
        f"{rank} BETWEEN before + 1 AND before + size" for rank in ranks.values()
    )
    is_integral = isinstance(values.schema["value"].dataType, IntegralType)
    distinct_upper_bound = (
        "least(size, high - low + 1)" if is_integral else "if(low < high, size, 1)"
    )

    scratch = Scratch(rows.sparkSession)
    bins = _build_initial_bins(values, by, bin_width)
    while True:
        target_bins, metrics = scratch.save_and_measure(
            bins.filter(contains_target_rank),
            fullest=F.max(F.expr(distinct_upper_bound)),
        )
        candidates = salted_join(values, target_bins, by, "n").filter(
            "value BETWEEN low AND high"
        )
        if (metrics["fullest"] or 0) <= MOST_VALUES_RANKED:
            break
        bins = _split_bins(candidates, by, _SUB_BIN_EXPR)

    quantile_columns = (
        F.expr(f"min(if(before + size >= {rank}, low, NULL))").alias(name)
        for name, rank in ranks.items()
    )
    ranked = _split_bins(candidates, by, "value")
    return ranked.groupBy(*by).agg(
        F.first("n").alias("n"), F.first("mean").alias("mean"), *quantile_columns
    )


def _build_initial_bins(
    values: DataFrame, by: Sequence[str], bin_width: float
) -> DataFrame:
    """Build histogram bins with their ``low`` and ``high`` values, ``size``, and count of values ``before`` them."""
    group_window = Window.partitionBy(*by)
    return (
        values.groupBy(*by, F.floor(F.col("value") / bin_width))
        .agg(
            *map(F.expr, _BIN_AGGREGATES), F.expr("sum(CAST(value AS double)) AS total")
        )
        .select(
            *by,
            "low",
            "high",
            "size",
            (F.sum("size").over(group_window.orderBy("low")) - F.col("size")).alias(
                "before"
            ),
            F.sum("size").over(group_window).alias("n"),
            (
                F.sum("total").over(group_window) / F.sum("size").over(group_window)
            ).alias("mean"),
        )
    )


def _split_bins(
    candidates: DataFrame, by: Sequence[str], sub_bin_expr: str
) -> DataFrame:
    """Split the candidates' bins into sub-bins. Within a group, a bin is identified by its ``before`` offset."""
    bin_window = Window.partitionBy(*by, "before").orderBy("low")
    return (
        candidates.groupBy(*by, "before", F.expr(sub_bin_expr).alias("finer"))
        .agg(
            *map(F.expr, _BIN_AGGREGATES),
            F.first("n").alias("n"),
            F.first("mean").alias("mean"),
        )
        .withColumn(
            "before", F.col("before") + F.sum("size").over(bin_window) - F.col("size")
        )
        .drop("finer")
    )
