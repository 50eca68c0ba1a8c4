"""Fuzz tests that compare CSV line and S3 event parsing against Python reference parsers."""

import json
import math
import re
from datetime import datetime
from random import Random
from urllib.parse import unquote_plus

from airledger.operators.lines import typed_projection
from airledger.operators.notifications import parse_notifications
from tests.comparing import to_sorted_tuples
from tests.making import make_s3_event, make_dataframe, line


def generate_mutations(text: str, characters: str, count: int) -> list[tuple[int, str]]:
    """Return indexed copies of the text, each with up to two characters inserted, replaced or removed."""
    rng, mutations = Random(0), []
    for index in range(count):
        mutated = text
        for _ in range(rng.randint(1, 2)):
            position = rng.randint(0, len(mutated))
            mutated = (
                mutated[:position]
                + rng.choice(["", *characters])
                + mutated[position + rng.randrange(2) :]
            )
        mutations.append((index, mutated))
    return mutations


def parse_line_in_python(text: str) -> tuple:
    """Parse a CSV line into typed values, raising ``ValueError`` if it is malformed."""

    def require(condition):
        if not condition:
            raise ValueError(text)

    fields = text.removesuffix("\r").split(",")
    require(
        len(fields) == 16
        and all(
            len(field) <= max_len for field, max_len in zip(fields, [20] * 5 + [4] * 2)
        )
    )
    raw_timestamps = [fields[7][:19], fields[8][:19], f"{fields[9][:10]} 00:00:00"]
    firstseen, lastseen, day = timestamps = [
        datetime.fromisoformat(raw).replace(tzinfo=None) for raw in raw_timestamps
    ]
    require([str(timestamp) for timestamp in timestamps] == raw_timestamps)
    require(set("".join(fields[10:])) <= set("0123456789+-.eE "))
    numbers = [float(field) if field else None for field in fields[10:]]
    require(all(number is None or math.isfinite(number) for number in numbers))
    return (*fields[:7], firstseen, lastseen, day.date(), *numbers)


def test_mutated_lines_match_reference_parser(spark):
    lines = generate_mutations(line(), "0123699,-+.eEdfT: \t\r_é", 20_000)
    expected = []
    for line_no, text in lines:
        try:
            expected.append((line_no, *parse_line_in_python(text)))
        except ValueError:
            continue
    assert 0.1 < len(expected) / len(lines) < 0.9
    assert (
        to_sorted_tuples(typed_projection(make_dataframe(spark, "line_no line", lines)))
        == expected
    )


def without_repeats(members: list[tuple]) -> dict:
    """Build a dict from JSON members, rejecting duplicate keys because they make the event ambiguous."""
    if len(dict(members)) < len(members):
        raise ValueError(members)
    return dict(members)


def parse_event_in_python(body: str) -> list[tuple]:
    """Return the position, bucket and decoded object key of each valid record."""
    try:
        records = json.loads(body, object_pairs_hook=without_repeats).get("Records", [])
    except ValueError:
        return []
    valid_records = []
    for position, record in enumerate(records):
        s3_entity = record.get("s3", {})
        bucket = s3_entity.get("bucket", {}).get("name")
        key = s3_entity.get("object", {}).get("key")
        if bucket and key and re.fullmatch("([^%]|%[0-9A-Fa-f]{2})*", key):
            valid_records.append((position, bucket, unquote_plus(key)))
    return valid_records


def test_mutated_events_match_reference_parser(spark):
    body = make_s3_event("a b=.csv", "c.csv").replace(
        '{"s3"', '{"sizes": [1, {"x": 2.5}], "s3"'
    )
    bodies = generate_mutations(body, "{}[],:\"'\\%+ 1\n/", 20_000)
    expected = [
        (index, *record)
        for index, text in bodies
        for record in parse_event_in_python(text)
    ]
    valid_df = parse_notifications(make_dataframe(spark, "number body", bodies)).filter(
        "valid"
    )
    assert (
        to_sorted_tuples(valid_df.select("number", "position", "bucket", "object_key"))
        == expected
    )
