"""Small synthetic tables that are dense in edge cases. Invalid lines and events are corrupted on purpose.

Values are drawn from short lists, so ties and duplicates are frequent. Timestamps lie on a 15-minute grid with up to
one second of jitter, so gaps fall on and next to every threshold. They span a month boundary and New York's DST gap.
"""

import gzip
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from airledger.schema import POSITION_COLUMNS
from tests.making import HEADER, make_s3_event, flight, write_upload, line, line_of

_DAYS = [
    "2023-11-30",
    "2024-01-31",
    "2024-02-28",
    "2024-03-09",
    "2024-03-10",
    "2024-03-17",
]
_AIRPORTS = [
    "HUB",
    "HUB",
    "hub",
    "HUB ",
    "AAAA",
    "BBBB",
    "cccc",
    "DDDD",
    "Ézé",
    'Q",\\',
    "",
    "",
    None,
]
_ADDRESSES = ["000000"] * 4 + [
    "abc001",
    "ABC001",
    "abc002",
    "abc003",
    " abc003",
    "xyz",
    "",
    None,
]
_CALLSIGNS = [
    "AAA1",
    "AAA1",
    " aaa1 ",
    "BBB22",
    "#N1",
    "x" * 20,
    "🛫" * 20,
    "  ",
    "",
    None,
]
_POSITIONS = [
    (10.0, 179.99),
    (10.01, -179.99),
    (89.99, 0.0),
    (90.0, 180.0),
    (-0.5, -0.5),
    (-0.45, -0.5),
    (-0.0, 5.0),
    (0.0, 5.0),
    (0.0, 0.0),
    (91.0, None),
    (None, 0.0),
    (1e300, -999.0),
]


def _line_with_positions(*values: str) -> str:
    return line(**dict(zip(POSITION_COLUMNS, values)))


INVALID_LINES = [
    "",
    "\r",
    HEADER,
    line() + ",",
    line().rpartition(",")[0],
    line(origin="KJFKX", callsign="🛫" * 21),
    line(callsign="y" * 6000),
    line(firstseen="", lastseen="NULL", day="\\N"),
    line(firstseen="2024-02-30 00:00:00", lastseen="2024-01-01", day="2024-1-1"),
    line(
        firstseen="2024-01-01T00:00:00",
        lastseen="2024-01-01 24:00:00",
        day="01/02/2024",
    ),
    line(
        firstseen=" 2024-01-01 00:00:00",
        lastseen="2024-01-01 23:59:60",
        day="2023-02-29",
    ),
    _line_with_positions("NaN", "1e999", "12abc", "1d", " ", "0x1p3"),
    _line_with_positions("-Infinity", '"1,5"', "\t1", ".", "1e", "٣"),
]

EDGE_CASE_LINES = [
    line() + "\r",
    line(altitude_2='"7"') + "\r",
    line(
        callsign="a\rb",
        number='""',
        icao24="\\N",
        registration='"NULL"',
        typecode="null",
        origin='""""',
    ),
    line(callsign='"A""B,C"', number="back\\slash", typecode=" padded "),
    line(
        firstseen="2024-03-10 02:30:00+05:00",
        lastseen="2024-03-10 02:45:59.999",
        day="2024-02-29 junk",
    ),
    line(
        firstseen="0001-01-01 00:00:00",
        lastseen="1582-10-10 00:00:00",
        day="9999-12-31",
    ),
    _line_with_positions("1e3", " +.5 ", "5.", "", "NULL", "1e-999"),
]

MALFORMED_BODIES = [
    None,
    "",
    "ping",
    "{}",
    '{"Records": []}',
    '{"Records": null}',
    '{"Records": [{}, null]}',
    make_s3_event("a.csv")[:-2],
    make_s3_event("a.csv") + " trailing",
    make_s3_event("a.csv") + "}",
    make_s3_event("a.csv") + ', {"is_end": true, "end_mark": ""}] junk',
    make_s3_event("a.csv") + make_s3_event("a.csv"),
    make_s3_event("a.csv").replace('"', "'"),
    make_s3_event("a.csv").replace("Records", "records"),
    make_s3_event("a.csv").replace("a.csv", "50%zz.csv"),
    make_s3_event("a.csv").replace("a.csv", "a%+1.csv"),
    make_s3_event("a.csv").replace("a.csv", "a.csv%4"),
    make_s3_event("a.csv", bucket=""),
    make_s3_event(""),
]

EDGE_CASE_FILE_NAMES = [".d.csv", "T10:00.csv", "_b.csv", "_dir/c.csv", "a.csv"]
EXPECTED_EDGE_CASE_LOADS = [
    *((key, "loaded", 1) for key in EDGE_CASE_FILE_NAMES),
    ("zero.csv", "loaded", 0),
]


def write_edge_case_files(folder: Path) -> Path:
    """Write files that Spark's built-in file sources skip or fail to read."""
    for key in EDGE_CASE_FILE_NAMES:
        write_upload(folder, key, line())
    (folder / "zero.csv").touch()
    return folder


def tables(seed: int) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    flights = [_random_flight(rng) for _ in range(900)] + _chains()
    flights += [
        row | {"load_id": rng.randint(1, 9)} for row in rng.sample(flights, 100)
    ]
    load_times = [
        datetime(2024, 3, 15) + timedelta(seconds=offset)
        for offset in (-423_000, -1, 0, 0, 1, 90_000)
    ]
    loads = [
        (load_id, rng.choice("abc"), rng.choice(load_times))
        for load_id in (0, 1, 2, 3, 5, 6, 7, 9, 20_001)
    ]
    request_times = [
        ts + timedelta(seconds=offset)
        for ts in load_times
        for offset in (-0.5, 0, 0, 1.5, 5000)
    ]
    files, lines = _make_uploads(rng, flights)
    return {
        "flights": flights,
        "flight_loads": loads,
        "flight_metrics": [
            (1, 5, datetime(2024, 3, 10, 2, 30), 8, "hub", None),
            (2, None, None, None, None, None),
        ],
        "landing_files": files,
        "landing_lines": lines,
        "landing_objects": _make_objects(),
        "notifications": _make_notifications(rng, files),
        "summary_requests": [
            (request_id, ts, None) for request_id, ts in enumerate(request_times)
        ],
    }


def _random_time(rng: Random) -> datetime:
    midnight = datetime.fromisoformat(rng.choice(_DAYS))
    return midnight + timedelta(
        minutes=15 * rng.randrange(130), seconds=rng.choice([0, 0, 0, 1, -1])
    )


def _random_flight(rng: Random) -> dict:
    start = _random_time(rng)
    end = start + timedelta(
        seconds=rng.choice([-60, 0, 1, 86_400, 86_401] + [900, 1800, 3600] * 15)
    )
    (latitude_1, longitude_1), (latitude_2, longitude_2) = rng.choices(_POSITIONS, k=2)
    return flight(
        callsign=rng.choice(_CALLSIGNS),
        icao24=rng.choice(_ADDRESSES),
        registration=rng.choice(["R1", "r1", "R2", "abc002", "", None]),
        typecode=rng.choice(["b738", "B738", "A320", "", None]),
        origin=rng.choice(_AIRPORTS),
        destination=rng.choice(_AIRPORTS),
        firstseen=start,
        lastseen=end,
        day=rng.choice([end.date()] * 9 + [date(2024, 3, 1)]),
        latitude_1=latitude_1,
        longitude_1=longitude_1,
        latitude_2=latitude_2,
        longitude_2=longitude_2,
        altitude_2=rng.choice([None, -7.62, 0.1 + 0.2, 5e-324, 1.7e308, 300.0]),
        load_id=rng.randint(2, 9),
    )


def _chains() -> list[dict]:
    """Build flights with a directed airport chain, reassigned registrations and track segments near the gap limit."""
    stops = ["HUB", "Z9", "Z1", "Z7", "Z3", "Z7", "Z5"]
    start = datetime(2024, 3, 20)
    rows = [
        flight(
            origin="ISL1",
            destination="ISL2",
            icao24="fff000",
            latitude_2=10.0,
            longitude_2=179.98,
        )
    ]
    for leg, (origin, destination) in enumerate(zip(stops, stops[1:])):
        times = {
            "firstseen": start + timedelta(hours=leg),
            "lastseen": start + timedelta(hours=leg, minutes=15),
        }
        identifiers = {
            "icao24": f"eee00{leg // 2}",
            "registration": f"LINK{(leg + 1) // 2}",
        }
        rows.append(
            flight(origin=origin, destination=destination, **times, **identifiers)
        )
    for gap in (0, 1800, 1801, 0, -1, 14_400, 14_401):
        start += timedelta(seconds=3600 + gap)
        end = start + timedelta(hours=1)
        rows.append(
            flight(
                icao24="ddd000",
                origin=None,
                destination="",
                firstseen=start,
                lastseen=end,
            )
        )
    return rows


def _make_uploads(rng: Random, flights: list[dict]) -> tuple[list[tuple], list[tuple]]:
    def make_valid_lines() -> list[str]:
        sample = rng.sample(flights, 4)
        return [
            *map(line_of, sample),
            line_of(sample[0]),
            line_of(sample[1] | {"number": "NEW"}),
            *EDGE_CASE_LINES,
        ]

    repeated = make_valid_lines()
    uploads = [
        ("a.csv", [HEADER, *repeated]),
        ("a.csv", ["other,header", *reversed(repeated)]),
        ("a.csv", [HEADER, *repeated, repeated[0]]),
        (
            "_hidden/_día=1/a+b 100% [x]*:.csv",
            [HEADER, *(text.removesuffix("\r") + "\r" for text in repeated)],
        ),
        ("no header.csv", make_valid_lines()),
        ("blank header.csv", ["", *make_valid_lines()]),
        ("long/" * 150 + "key.csv", [HEADER]),
        ("nothing.csv", []),
        ("faulty.csv", [HEADER, *make_valid_lines(), *INVALID_LINES]),
        ("ends blank.csv", [HEADER, line(), ""]),
        ("sound.csv.gz", [HEADER, *make_valid_lines()]),
        ("faulty.csv.gz", [HEADER, line(), line(day="")]),
        ("nothing.csv.gz", []),
        ("shouted.CSV", [HEADER, *repeated]),
        ("notes.txt", ["notes", "not flights"]),
    ]
    sunday_night = datetime(2024, 3, 10, 23, 50)
    times = [
        sunday_night,
        sunday_night,
        datetime(2024, 3, 11, 0, 5),
        datetime(2024, 3, 10, 1, 55),
        _random_time(rng),
    ]
    files = [
        (file_id, "inbox", key, rng.choice(times))
        for file_id, (key, _) in enumerate(uploads)
    ]
    lines = [
        (file_id, i, text)
        for file_id, (_, texts) in enumerate(uploads)
        for i, text in enumerate(texts, start=1)
    ]
    files.append((90, "elsewhere", "a.csv", sunday_night))
    lines += [(90, 2, line()), (90, 70_000, line()), (99, 1, HEADER), (99, 2, line())]
    return files, lines


def _make_objects() -> list[tuple]:
    csv_bytes = f"{HEADER}\n{line()}\n".encode()
    objects = [
        ("a.csv", csv_bytes + b"short"),
        ("a.csv", csv_bytes),
        ("a.csv", csv_bytes),
        ("_dir/.T10:00 [x].csv", csv_bytes[:-1]),
        ("zero.csv", b""),
        ("latin.csv", b"\xd8" + csv_bytes),
        ("packed.csv", gzip.compress(csv_bytes)),
        (
            "sound.csv.gz",
            gzip.compress(csv_bytes[:200]) + gzip.compress(csv_bytes[200:]),
        ),
        ("junk.csv.gz", gzip.compress(csv_bytes) + b"x"),
        ("zero.csv.gz", b""),
        ("other.txt", csv_bytes),
    ]
    return [
        (file_id, "inbox", key, datetime(2024, 4, 1), content)
        for file_id, (key, content) in enumerate(objects)
    ]


def _make_notifications(rng: Random, files: list[tuple]) -> list[tuple]:
    deliveries = [(_random_time(rng), body) for body in MALFORMED_BODIES]
    for _, bucket, key, landed_at in files * 3:
        keys = [key, *rng.choice([[], [key], ["", "unknown.csv"]])]
        body = make_s3_event(
            *keys, bucket=bucket, sequencer=rng.choice(["01", "02", "", None])
        )
        delay = timedelta(seconds=rng.choice([-1, 0, 0.5, 61.9, 900, 900.001, 10**7]))
        deliveries.append(
            (
                landed_at + delay,
                rng.choice([body, f" {body.replace(', ', ',' + chr(10))}\n"]),
            )
        )
    return [(delivery_id, *delivery) for delivery_id, delivery in enumerate(deliveries)]
