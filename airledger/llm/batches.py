"""Apply vectorised Python functions to a column in size-bounded slices, without a shuffle."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from airledger.llm.arrays import bounded_slices

SLICE_SIZE = 1 << 20


def sanitize_text(text_col: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(text_col).cast("string"), F.lit("")))


def iter_slices(values: pa.Array, max_size: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Yield slices of at most ``max_size`` string bytes or list elements. An oversized value gets its own slice."""
    is_list = pa.types.is_nested(values.type)
    sizes = pc.list_value_length(values) if is_list else pc.binary_length(values)
    return (
        values[row_slice]
        for row_slice in bounded_slices(sizes.fill_null(0).to_numpy(), max_size)
    )


def release_free_memory() -> None:
    """Release memory freed by Arrow and NumPy to the operating system.

    Executors keep several idle Python workers per core, and each would otherwise stay at its peak memory usage.
    """
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def add_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute_fn: Callable,
    schema_ddl: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns declared in ``schema_ddl``, replacing any existing columns with the same names.

    ``compute_fn`` receives a slice of ``input_col`` as an Arrow array and returns one struct or tuple per row. The
    other columns never leave the JVM. The result is unpacked with the ``inline`` generator, which prevents Spark from
    re-evaluating ``compute_fn`` for a filter on its output.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def compute_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch, slice_size):
                yield pa.array(compute_fn(batch_slice), arrow_type)
            release_free_memory()

    result_col = F.arrow_udf(compute_slices, schema)(input_col)
    return df.drop(*schema.names).select("*", F.inline(F.array(result_col)))
