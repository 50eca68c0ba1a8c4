"""Detect duplicate uploads and records before loading, since loads never deduplicate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.fields import without_line_end
from airledger.functions.flights import is_known, transponder
from airledger.operators.joins import look_up
from airledger.operators.lines import data_lines, typed_projection
from airledger.schema import FLIGHT_COLUMNS
from airledger.sources.landing import CSV
from airledger.sources.scratch import materialize
from airledger.sources.tables import read_tables

_HEX_DIGITS_PER_WORD = 15
_WORDS_PER_FINGERPRINT = 3


def duplicate_uploads(landing_files: DataFrame, landing_lines: DataFrame) -> DataFrame:
    """Match each file that has data lines to the earliest file with the same multiset of lines.

    Headers and line endings are ignored. ``kind`` is ``original`` for the earliest file, ``same_key`` for a duplicate
    with the same bucket and key, and ``other_key`` for any other duplicate.

    A file's fingerprint is its line count and the sum of 180 bits of each line's SHA-256. Partial aggregation runs
    before the shuffle, so no text is shuffled and large files don't cause skew.
    """
    offsets = range(
        1, _HEX_DIGITS_PER_WORD * _WORDS_PER_FINGERPRINT, _HEX_DIGITS_PER_WORD
    )
    words = [
        F.conv(F.substring("digest", pos, _HEX_DIGITS_PER_WORD), 16, 10).cast(
            "decimal(19, 0)"
        )
        for pos in offsets
    ]
    fingerprints = (
        data_lines(landing_lines)
        .select("file_id", F.sha2(without_line_end("line"), 256).alias("digest"))
        .groupBy("file_id")
        .agg(
            F.count("*").alias("data_lines"),
            F.array(*map(F.sum, words)).alias("fingerprint"),
        )
    )
    files = materialize(landing_files.join(fingerprints, "file_id"))
    content_keys = ["data_lines", "fingerprint"]
    earliest_file = F.min(
        F.struct("landed_at", "file_id", "bucket", "object_key")
    ).alias("original")
    kind = (
        F.when(F.col("file_id") == F.col("original.file_id"), "original")
        .when(
            F.expr("bucket = original.bucket AND object_key = original.object_key"),
            "same_key",
        )
        .otherwise("other_key")
    )
    return look_up(
        files, files.groupBy(content_keys).agg(earliest_file), content_keys
    ).select(
        "file_id",
        "data_lines",
        F.col("original.file_id").alias("original_file_id"),
        kind.alias("kind"),
    )


def landing_overlap(
    landing_files: DataFrame, landing_lines: DataFrame, flights: DataFrame
) -> DataFrame:
    """Count the valid lines in each ``.csv`` file that are already stored, changed or new.

    A line is ``already_stored`` if it matches a flight on all 16 columns. Otherwise it is ``changed`` if it matches
    on transponder and ``firstseen``, and ``fresh`` if not.

    To keep the full-row join small, flights are prefiltered to the transponder and ``firstseen`` keys of the incoming
    lines, and lines are prefiltered to the start dates of those candidate flights.
    """
    files = landing_files.filter(F.col("object_key").endswith(CSV)).select("file_id")
    lines = materialize(
        typed_projection(
            data_lines(landing_lines)
            .join(files, "file_id", "left_semi")
            .drop("line_no")
        )
    )
    candidates = materialize(_find_candidate_matches(flights, lines))
    to_compare = _join_dates(lines, candidates, "left_semi")
    new_lines = _join_dates(lines, candidates, "left_anti")

    row_struct = F.struct(*FLIGHT_COLUMNS).alias("flight")
    stored = candidates.select(row_struct, F.lit(True).alias("is_stored"))
    versions = candidates.filter(is_known("icao24")).select(
        transponder(), "firstseen", F.lit(True).alias("has_version")
    )
    compared = to_compare.select(
        "file_id", transponder(), "firstseen", row_struct
    ).join(stored, "flight", "left")
    compared = look_up(
        compared.drop("flight"), versions.distinct(), ["transponder", "firstseen"]
    )
    classified = compared.unionByName(
        new_lines.select("file_id"), allowMissingColumns=True
    )
    counts = classified.groupBy("file_id").agg(
        F.count("is_stored").alias("already_stored"),
        F.expr("count_if(is_stored IS NULL AND has_version) AS changed"),
        F.expr("count_if(is_stored IS NULL AND has_version IS NULL) AS fresh"),
    )
    return files.join(counts, "file_id", "left").fillna(0)


def _find_candidate_matches(flights: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the distinct flights that match a line on transponder (including null or blank) and ``firstseen``.

    The join key is a hash of both values. A collision only adds a false positive that matches no line later.
    """
    join_key = F.xxhash64(transponder(), "firstseen")
    line_keys = lines.select(join_key.alias("_wanted")).distinct()
    candidates = _join_dates(flights, lines, "left_semi").join(
        line_keys, join_key == F.col("_wanted"), "left_semi"
    )
    # Including the join key lets deduplication reuse the join's partitioning and avoid a second shuffle.
    return (
        candidates.select(join_key.alias("key"), *FLIGHT_COLUMNS).distinct().drop("key")
    )


def _join_dates(rows: DataFrame, other_df: DataFrame, how: str) -> DataFrame:
    """Broadcast join ``rows`` to the distinct start dates of ``other_df``, which stay few at any data volume."""
    start_date = F.unix_date(F.col("firstseen").cast("date"))
    dates = other_df.select(start_date.alias("_date")).distinct()
    return rows.join(F.broadcast(dates), start_date == F.col("_date"), how)


def run_duplicate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate uploads for the input tables in ``data_dir``."""
    return duplicate_uploads(
        *read_tables(spark, data_dir, "landing_files", "landing_lines")
    )


def run_landing_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the overlap between uploads and stored flights for the input tables in ``data_dir``."""
    return landing_overlap(
        *read_tables(spark, data_dir, "landing_files", "landing_lines", "flights")
    )
