"""Determine each upload's load status from its validated lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger import status
from airledger.operators.lines import LINE_ENCODING_ERROR, FILE_ERROR_PREFIX


def load_outcomes(
    uploads: DataFrame, validated_df: DataFrame, quarantine: bool = False
) -> DataFrame:
    """Add the load status, line counts and failure reason to each upload.

    One invalid line rolls back the whole file unless ``quarantine`` is set. A file that couldn't be fully read is
    always rolled back, with the read error as its ``reason``. Other rollbacks report ``bad_encoding`` if any line isn't
    UTF-8, and ``bad_line`` otherwise. A file without data lines succeeds with zero rows. Uploads marked ``ignored``
    are not evaluated. Each file's outcome is independent of the others.
    """
    errors = F.col("problems")
    has_errors = errors.isNotNull()
    file_error = F.when(
        errors.startswith(FILE_ERROR_PREFIX),
        F.replace(errors, F.lit(FILE_ERROR_PREFIX)),
    )
    file_stats = (
        validated_df.groupBy("file_id", "problems")
        .agg(F.count("*").alias("n"), F.min("line_no").alias("line_no"))
        .groupBy("file_id")
        .agg(
            F.sum("n").alias("data_lines"),
            F.sum(F.when(has_errors, F.col("n"))).alias("bad_lines"),
            F.min(F.when(has_errors, F.struct("line_no", "problems"))).alias(
                "first_bad"
            ),
            F.max(file_error).alias("fault"),
            F.when(F.bool_or(errors == LINE_ENCODING_ERROR), status.BAD_ENCODING)
            .otherwise(status.BAD_LINE)
            .alias("flaw"),
        )
    )
    is_evaluated = ~F.col("ignored")
    line_count = F.zeroifnull("data_lines")
    bad_line_count = F.zeroifnull("bad_lines")
    is_accepted = is_evaluated & (
        F.col("fault").isNull() if quarantine else bad_line_count == 0
    )
    return uploads.join(file_stats, "file_id", "left").select(
        *uploads.columns,
        F.when(is_accepted, status.LOADED)
        .when(is_evaluated, status.ROLLED_BACK)
        .otherwise(status.IGNORED)
        .alias("status"),
        F.when(is_accepted, status.OK)
        .when(is_evaluated, status.FAILED)
        .alias("status_code"),
        F.when(is_evaluated, line_count).alias("data_lines"),
        F.when(is_evaluated, bad_line_count).alias("bad_lines"),
        F.col("first_bad.line_no").alias("first_bad_line"),
        F.when(is_accepted, line_count - bad_line_count)
        .otherwise(0)
        .alias("rows_loaded"),
        F.expr(
            "concat('line ', first_bad.line_no, ' (', first_bad.problems, ')')"
        ).alias("error"),
        F.when(is_evaluated & ~is_accepted, F.coalesce("fault", "flaw")).alias(
            "reason"
        ),
    )


def is_salvageable() -> Column:
    """Check whether a load was rolled back only for line-level errors, so the file's valid lines are still usable."""
    return F.coalesce(
        F.col("reason").isin(status.BAD_ENCODING, status.BAD_LINE), F.lit(False)
    )
