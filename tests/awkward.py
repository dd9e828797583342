"""Small tables dense with edge cases: ties, duplicates, key skew, clock skew and NaN.

All data here, including the deliberately corrupted lines, is synthetic.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from kerbline.sources import tables
from tests.inputs import EPOCH, MIDTOWN, MUSEUM, STATION
from tests.support import at

EDGE_CASE_POINTS = [
    *[(None, 40.75), (-73.98, None), (math.nan, 40.75), (-73.98, math.inf), (0.0, 0.0)],
    *[
        (73.9779, 40.7456),
        (40.75, -73.98),
        (-74.05, 40.6),
        (-73.7, 40.6),
        (-73.9, 41.0),
    ],
    *[(-73.9, 40.5), (-200.0, 40.7), (1e-6, 39.2699), (3e30, -1e12)],
]


def generate_edge_case_rows(seed: int) -> dict[tables.Table, list[dict]]:
    rng = Random(seed)
    rides, fares = _generate_rides_and_fares(rng)
    return {
        tables.RIDE_EVENTS: _add_duplicates(rng, rides),
        tables.FARE_EVENTS: _add_duplicates(rng, fares),
        tables.TAXI_REQUESTS: _generate_requests(rng),
        tables.CAR_EVENTS: _add_duplicates(rng, _generate_car_events(rng)),
        tables.TRADES: _generate_customer_events(
            rng, "trade_id", "trade_info", [1, 1, 1, 2, 3, 9, None]
        ),
        tables.CUSTOMER_UPDATES: _generate_customer_events(
            rng, "update_id", "customer_info", [1, 1, 2, 3, 4]
        ),
        tables.USER_EVENTS: _generate_user_events(rng),
        tables.EVENTS: _add_duplicates(rng, _generate_events(rng)),
        tables.BIKE_TRIPS: _add_duplicates(rng, _generate_bike_trips(rng)),
        tables.BIKE_STATIONS: _generate_bike_stations(rng),
        tables.POST_LINES: _generate_archive_rows(
            rng, [{"line": line} for line in _generate_post_lines(rng)]
        ),
        tables.LANGUAGE_LINES: _generate_archive_rows(
            rng, [{"line": line} for line in LANGUAGE_LINES]
        ),
        tables.FEED_LINES: _generate_archive_rows(rng, _generate_feed_lines(rng)),
    }


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    with_duplicates = rows + rng.sample(rows, len(rows) // 8) + [rng.choice(rows)] * 30
    rng.shuffle(with_duplicates)
    return with_duplicates


def _random_arrival_time(
    rng: Random, event_time: datetime, allowed_lateness: int
) -> datetime:
    typical_delays = [0, 1, allowed_lateness / 2, allowed_lateness] * 5
    return event_time + timedelta(
        seconds=rng.choice([*typical_delays, allowed_lateness + 1e-6, 9000, -20_000])
    )


def _random_point(rng: Random) -> tuple:
    uniform_point = (rng.uniform(-74.0, -73.96), rng.uniform(40.73, 40.77))
    near_midtown = (MIDTOWN[0] + 0.0014, MIDTOWN[1] + 0.00125)
    choices = [
        MIDTOWN,
        near_midtown,
        STATION,
        MUSEUM,
        uniform_point,
        rng.choice(EDGE_CASE_POINTS),
    ]
    return rng.choices(choices, [10, 4, 3, 1, 5, 2])[0]


def _random_minute(rng: Random) -> int:
    """Return a minute offset, usually within half an hour and otherwise within two days."""
    return rng.randrange(30) if rng.random() < 0.7 else 30 * rng.randrange(96)


def _generate_rides_and_fares(rng: Random) -> tuple[list[dict], list[dict]]:
    rides, fares = [], []
    for ride_id in [-5, 2**62, *rng.sample(range(900_000), 330)]:
        started_at = at(_random_minute(rng), rng.choice([0, 0, 0, 0.0005, 59.999999]))
        duration_seconds = rng.choice([0, -90, 7200, 7200.000001, 86_400, 90_000])
        if rng.random() < 0.8:
            duration_seconds = rng.randrange(60, 600) + rng.choice([0, 0.25])
        ended_at = (
            started_at + timedelta(seconds=duration_seconds)
            if rng.random() < 0.98
            else EPOCH
        )
        id_fields = {
            "ride_id": ride_id,
            "taxi_id": rng.choice([1] * 6 + list(range(12))),
            "driver_id": rng.choice([7, 7, 7, -1, 8, 9]),
        }
        coordinates = (*_random_point(rng), *_random_point(rng))
        ride = {
            **id_fields,
            **dict(zip(("start_lon", "start_lat", "end_lon", "end_lat"), coordinates)),
            "start_time": started_at,
            "passenger_cnt": rng.choice([0, 1, 2, 5, 255]),
        }
        for is_start, event_time, end_time in (
            (True, started_at, EPOCH),
            (False, ended_at, ended_at),
        ):
            if rng.random() < 0.93:
                arrival_time = _random_arrival_time(rng, event_time, 60)
                rides.append(
                    {
                        **ride,
                        "is_start": is_start,
                        "end_time": end_time,
                        "arrival_time": arrival_time,
                    }
                )
                if not is_start and ride_id % 9 == 0:
                    rides[-1]["start_time"] += timedelta(
                        seconds=3701 * (ride_id % 7 - 3)
                    )
        if rng.random() < 0.9:
            fare_time = started_at + timedelta(
                seconds=rng.choice([0, 0, 0, 60, -60, 60.000001, -3000])
            )
            amounts = [
                None,
                *map(Decimal, ["0", "0.10", "0.20", "-3.50", "9999999999.99"]),
            ]
            fares.append(
                {
                    **id_fields,
                    **{
                        name: rng.choice(amounts)
                        for name in ("tip", "tolls", "total_fare")
                    },
                    "driver_id": rng.choice([id_fields["driver_id"], 11]),
                    "start_time": fare_time,
                    "payment_type": rng.choice(
                        ["CARD", "card ", "", None, "a,b", "x\ny", "€"]
                    ),
                    "arrival_time": _random_arrival_time(rng, fare_time, 60),
                }
            )
    return rides, fares


def _generate_requests(rng: Random) -> list[dict]:
    bodies_by_kind = {
        "nearest": [
            *[
                "-73.9779,40.7456",
                "-73.99,\t 40.75",
                "-73.97, 40.76",
                "0, 40.7",
                "-0.0,0",
                "12,39.27",
            ],
            *["-73.98,40.74"] * 6,
            *["-73.98 ,40.7", "1e1,2", "-73.98,40.75\n", "", None],
        ],
        "ongoing": [
            "0",
            "0",
            "1",
            "5",
            "-3",
            "007",
            "120",
            "1.5",
            " 5",
            "1234567890",
            None,
        ],
        "filter": [
            *[
                "is_start = 1",
                "end_lon > -74 AND passenger_cnt <= 2",
                "age_minutes >= 3",
            ],
            *[
                "start_lon >= -73.99",
                "age_minutes < 1 AND is_start = 0",
                "end_lat < 40.75",
            ],
            *[
                "is_start == 1",
                "is_start = 1 and end_lat > 0",
                "1 = 1",
                "is_start = 1 AND ",
                None,
            ],
        ],
    }
    requests = [
        (kind, body) for kind, bodies in bodies_by_kind.items() for body in bodies
    ]
    return [
        {
            "request_id": request_id,
            "kind": kind,
            "issued_at": at(_random_minute(rng)),
            "body": body,
        }
        for request_id, (kind, body) in zip(
            rng.sample(range(99), len(requests)), requests
        )
    ]


def _generate_car_events(rng: Random) -> list[dict]:
    events, elapsed_by_car = [], {}
    for i in range(300):
        car_id = rng.choice(["a", "a", "a", "A", "a ", "ü", "never stops"])
        elapsed_by_car[car_id] = elapsed_by_car.get(car_id, 0) + rng.choice(
            [0, 5, 5, 5, 15, 15.000001, 40]
        ) * (1 if car_id == "a" else rng.choice([1, 1, 7]))
        stop_speeds = (
            [] if car_id == "never stops" else [0.0, -0.0, None, math.nan, math.inf]
        )
        events.append(
            {
                "event_id": f"{rng.choice('zé😀Ａ')}{i}",
                "car_id": car_id,
                "ts": at(seconds=elapsed_by_car[car_id]),
                "lon": rng.choice([8.5, None]),
                "consumption": [None, math.nan, 0.6, 7.5, -1.0][i % 5],
                "speed": rng.choice([*stop_speeds, *[-3.9, 12.0, 40.9, 88.5] * 4]),
                "throttle": rng.choice([None, math.nan, *[10.1, 11.3, 17.7] * 5]),
                "arrival_time": (
                    _random_arrival_time(rng, at(seconds=elapsed_by_car[car_id]), 30)
                    if i < 30
                    else at(
                        seconds=elapsed_by_car[car_id]
                        + rng.choice([0, 10, 30, 30, 31, 70])
                    )
                ),
            }
        )
    return events


def _generate_customer_events(
    rng: Random, id_col: str, payload_col: str, customer_ids: list
) -> list[dict]:
    rows = []
    for base_id in rng.sample(range(-50, 500), 150):
        event_time = at(seconds=10 * rng.randrange(60))
        rows.append(
            {
                id_col: base_id + rng.choice([0, 2**60]),
                "customer_id": rng.choice(customer_ids),
                "ts": event_time,
                payload_col: rng.choice(
                    [None, "", " padded ", "größer", f"note {base_id}"]
                ),
                "arrival_time": _random_arrival_time(rng, event_time, 60),
            }
        )
    return rows


def _generate_user_events(rng: Random) -> list[dict]:
    rows = []
    for event_id in rng.sample(range(1000), 250):
        arrival_seconds = rng.randrange(80) / 4
        rows.append(
            {
                "event_id": event_id,
                "user_id": rng.choice(["U0", "U0", "u0", "", None]),
                "source_partition": rng.choice([0, 0, 1, 5]),
                "ts": at(
                    seconds=arrival_seconds
                    - rng.choice([-0.25, 0, 0, 0, 0.25, 0.499999, 1, 7])
                ),
                "arrival_time": at(seconds=arrival_seconds),
            }
        )
    return rows


def _generate_events(rng: Random) -> list[dict]:
    timestamps = [
        None,
        EPOCH,
        EPOCH - timedelta(days=9),
        *(at(minute) for minute in range(25)),
    ]
    return [
        {
            "event_id": rng.choice([2**63 - 1, *range(40)]),
            "ts": rng.choice(timestamps),
            "user_id": rng.choice([1, 1, 1, 2, 3, None]),
            "event_type": rng.choice(
                [*["view", "purchase", "click"] * 3, "Click", "error", None]
            ),
        }
        for _ in range(250)
    ]


def _generate_bike_trips(rng: Random) -> list[dict]:
    dates = [
        datetime(2023, month, 12, hour, 30)
        for month in (1, 3, 11)
        for hour in (0, 2, 23)
    ]
    terminals = [1, 1, 1, 2, 3, 4, 5, 6, 99, None]
    return [
        {
            "trip_id": trip_id,
            "duration": rng.choice([None, 0, -5, 600, 10_800, 10_801, 2**31 - 1]),
            "start_date": rng.choice(dates),
            "start_terminal": rng.choice(terminals),
            "end_date": rng.choice([*dates, None]),
            "end_terminal": rng.choice([*terminals, 7]),
            "bike_id": rng.choice([1, 1, 2, None, rng.randrange(10, 90)]),
        }
        for trip_id in range(200)
    ]


def _generate_bike_stations(rng: Random) -> list[dict]:
    locations = [(21.2, 44.1), (21.2, 44.1), (None, 44.2), (21.3, math.nan)]
    locations += [(rng.uniform(21, 22), rng.uniform(44, 45)) for _ in range(4)]
    return [
        {
            "station_id": station_id,
            "name": rng.choice(["Quay", None]),
            "lon": lon,
            "lat": lat,
        }
        for station_id, (lon, lat) in enumerate(locations, 1)
    ]


def _generate_archive_rows(rng: Random, lines: list[dict]) -> list[dict]:
    """Assign each line a non-contiguous ID and a file name unrelated to line order."""
    line_ids = rng.sample(range(-100, 10 * len(lines)), len(lines))
    return [
        {**line, "line_id": line_id, "file_name": f"part {rng.randrange(3)}"}
        for line, line_id in zip(lines, line_ids)
    ]


LANGUAGE_LINES = [
    *[
        "name,link",
        "Fern,x",
        "FERN,y",
        "C#,x,,",
        " Moss,x",
        "Élan,x",
        "Reed,",
        "Sedge",
        "a,b,c",
    ],
    *["", None, *(f"L{i},x" for i in range(12))],
]


def _generate_post_lines(rng: Random) -> list[str | None]:
    lines = [
        '<?xml version="1.0"?>',
        "<posts>\r",
        "</posts>",
        "",
        None,
        "<row />",
        '<other Id="1" />',
    ]
    tags = [
        "fern",
        "Fern",
        "c#",
        " moss",
        "élan",
        "reed",
        "name",
        "",
        *(f"l{n}" for n in range(12)),
    ]
    for _ in range(160):
        dates = [
            f"{year}-02-28T23:59:59" for year in (2009, 2010, 2010, 2010, 2021, 2022)
        ] * 3
        dates += ["2010-03-14T02:30:00.000001", "2010-02-30T00:00:00", "2010", "soon"]
        attributes = {
            "Id": rng.choice([*map(str, range(25)), "007", "x", "-4"]),
            "ID": "5",
            "CreationDate": rng.choice(dates),
            "LastActivityDate": rng.choice(dates),
            "Score": rng.choice([*["-1", "12"] * 8, "", "1234567890", " 1"]),
            "Title": rng.choice(["", " wide  ", "a > b", "Id='3'", "null"]),
            "Body": rng.choice(
                ["&amp;lt;p&amp;gt;", "one&#xA;&quot;two&quot; 🚲", "long " * 9000]
            ),
            "Tags": "".join(
                f"&lt;{tag}&gt;" for tag in rng.choices(tags, k=rng.randrange(6))
            ),
        }
        sampled_attributes = rng.sample(list(attributes.items()), rng.randrange(6, 9))
        line = (
            "<row "
            + " ".join(f'{name}="{value}"' for name, value in sampled_attributes)
            + "/>"
        )
        lines.append(
            rng.choice([*[line, f"  {line}\r"] * 6, line[:-9], f"{line} more"])
        )
    return lines


_VALID_LINES = {
    "raw_trip": "1,2,V,1,N,2024-03-10 02:30:00,2024-03-04 10:00:00,1,60,1.0,-73.9,40.7,-73.8,40.8",
    "raw_fare": "1,2,V,2024-03-10 02:30:00,CASH,5,0,0.5,1.00,0,6.5",
    "ride": "7,END,2024-03-10 02:30:00,2024-03-04 10:00:00,-73.9,40.7,-73.8,40.8,2,1,3",
    "fare": "7,1,3,2024-03-10 02:30:00, Card ,1.5,-0.25,",
    "car": "van 1,e1;,,,,,1.5; ,30,,,12.5,,,,,,,40,\t8.1,49.2,2024-03-04T17:53:10+0100",
    "bike_trip": '5,10801,2023-03-12 2:5,"Quay",1,2023-03-12 09:05,,2,8,Member,00120',
    "bike_station": "1,Quay,44.1,21.2,15,Town,1/2/2022",
}
_EDGE_CASE_FIELDS = [
    *[
        "",
        "01",
        "2",
        "-3",
        "+3",
        " 4",
        "12345",
        "1234567890",
        "1" * 19,
        "1.",
        ".5",
        "2.345",
        "1e3",
    ],
    *[
        "NaN",
        "٣",
        "START",
        "start",
        "a\rb",
        "2024-02-29 23:59:59",
        "2023-02-29 10:00:00",
    ],
    *[
        "2024-03-04 24:00:00",
        "2024-03-04 9:5",
        "2024-03-04 9:60",
        "2024-03-04T10:00:00Z",
    ],
    *["2024-03-04T10:00:00-18:00", "2024-03-04T10:00:00+1801", "2024-03-04T10:00:00"],
]


def _generate_feed_lines(rng: Random) -> list[dict]:
    """Generate each feed's valid line, plus variants with every edge-case value in every field."""
    lines = []
    for feed, valid_line in _VALID_LINES.items():
        fields = valid_line.split(",")
        variants = [
            valid_line,
            valid_line,
            f"{valid_line}\r",
            f"{valid_line}\r\r",
            f"{valid_line},",
            valid_line[:20],
            "",
            None,
        ]
        variants += [
            ",".join([*fields[:index], value, *fields[index + 1 :]])
            for index in range(len(fields))
            for value in _EDGE_CASE_FIELDS
        ]
        lines += [{"feed": feed, "line": line} for line in variants]
    rng.shuffle(lines)
    return lines
