"""Split a DataFrame into sequential batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions import ColumnOrName, as_column


def split_by_range(
    df: DataFrame, range_col: ColumnOrName, max_batches: int
) -> list[DataFrame]:
    """Split ``df`` into at most ``max_batches`` disjoint, similarly sized ranges that cover every row.

    ``range_col`` must be a non-null integer. Rows with the same value go to the same batch, and range filters on a
    stored column are pushed down to the scan.
    """
    if max_batches < 2:
        return [df]
    range_col = as_column(range_col)
    quantiles = [i / max_batches for i in range(1, max_batches)]
    boundaries, max_value = df.select(
        F.percentile_approx(range_col, quantiles, 100), F.max(range_col)
    ).first()
    batches = []
    for boundary in sorted(set(boundaries or ()) - {max_value}):
        batches.append(df.filter(range_col <= boundary))
        df = df.filter(range_col > boundary)
    return [*batches, df]
