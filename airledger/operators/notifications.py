"""Parse S3 object-created event notifications into object references."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Only the event fields used here; all others are ignored.
EVENT_SCHEMA = """
    Records array<struct<s3: struct<bucket: struct<name: string>, object: struct<key: string, sequencer: string>>>>
"""

_INVALID_ESCAPE_PATTERN = "%(?![0-9A-Fa-f]{2})"


def parse_notifications(notifications: DataFrame) -> DataFrame:
    """Explode ``body`` into records with ``position``, ``bucket``, ``object_key``, ``sequencer``, ``uri``, ``valid``.

    A record is valid if it has a bucket and a URL-decodable key; otherwise its object columns are null.
    A body without records produces one invalid row, so no event is silently dropped. Supports streaming DataFrames.
    """
    passthrough_cols = [name for name in notifications.columns if name != "body"]
    records = F.expr(
        "if(size(parsed) = 2 AND get(parsed, 1).end_mark = sha2(body, 256), parsed[0].Records, NULL)"
    )
    bucket = F.col("record.s3.bucket.name")
    encoded_key = F.col("record.s3.object.key")
    decoded_key = F.col("decoded")
    is_valid = F.coalesce((bucket != "") & (decoded_key != ""), F.lit(False))
    return (
        notifications.withColumn("parsed", _parse_with_sentinel(F.col("body")))
        .select(
            *passthrough_cols, F.posexplode_outer(records).alias("position", "record")
        )
        .withColumn(
            "decoded",
            F.when(
                ~encoded_key.rlike(_INVALID_ESCAPE_PATTERN),
                F.try_url_decode(encoded_key),
            ),
        )
        .select(
            *passthrough_cols,
            F.zeroifnull("position").alias("position"),
            F.when(is_valid, bucket).alias("bucket"),
            F.when(is_valid, decoded_key).alias("object_key"),
            F.when(is_valid, F.coalesce("record.s3.object.sequencer", F.lit(""))).alias(
                "sequencer"
            ),
            F.when(
                is_valid, F.concat(F.lit("s3://"), bucket, F.lit("/"), decoded_key)
            ).alias("uri"),
            is_valid.alias("valid"),
        )
    )


def _parse_with_sentinel(body: Column) -> Column:
    """Parse the body and a trailing sentinel as a JSON array; null if the body is malformed or has duplicate keys.

    ``from_json`` tolerates some syntax errors, and all of Spark's parsers ignore trailing text after a complete value.
    The sentinel is the second element only if there is no such text. It is the body's hash, so a body can't forge it.
    """
    json_array = F.concat(
        F.lit("["), body, F.lit(', {"end_mark": "'), F.sha2(body, 256), F.lit('"}]')
    )
    parsed = F.from_json(json_array, f"array<struct<{EVENT_SCHEMA}, end_mark string>>")
    return F.when(F.try_parse_json(json_array).isNotNull(), parsed)
