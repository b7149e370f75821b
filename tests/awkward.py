"""Test tables covering each rule's edge cases. All rows, including corrupt ones, are synthetic."""

import math
import random

from tests.support import (
    parse_date,
    parse_timestamp,
    make_observation,
    make_report,
    make_station,
)

EDGE_CASE_IDS = [
    "",
    " ",
    "aa000000001",
    " AA000000001 ",
    "AA,comma",
    "AA\nbreak",
    "ÄÄ1",
    "￮",
    "😀",
]

STATIONS = [
    make_station("AA000000001", 50.0, 8.0),
    make_station("AA000000002", 50.0, 8.0, None),
    make_station("AA000000003", 50.008, 8.0, -999.9),
    make_station("AA000000004", 50.016, 8.0),
    make_station("AA000000005", 50.4, 8.1),
    make_station("BB-east", -17.0, 179.9995),
    make_station("BB-west", -17.0, -179.9995),
    make_station("BB-line", -17.1, 180.0),
    make_station("CC-pole", 90.0, 0.0),
    make_station("CC-near", 89.9, 135.0),
    make_station("CC-over", 89.9, -45.0),
    make_station("ZZ-equator", -0.0, 0.001),
    make_station("ZZ-placeholder", 0.0, -0.0),
    make_station("ZZ-off-map", 91.0, 10.0),
    make_station("ZZ-unknown", None, 10.0),
    make_station("ZZ-nan", math.nan, 10.0, math.nan),
]
NON_REPORTING_STATIONS = [
    make_station("AA-silent", 50.1, 8.0, math.inf),
    make_station("aA000000001", 50.0, 8.0),
    make_station("AA-rain", 50.2, 8.0),
    make_station("￮", 50.0, 8.0),
    make_station("😀", 50.0, 8.0),
]

EDGE_CASE_LINES = [
    "",
    "   ",
    ",,,,",
    "A,x",
    "A,x,,,,",
    "A,x, ",
    "A,x,,5",
    "A,x,TMAX",
    "A,x,TMAX,,,,",
    "A,x,TMAX, ",
    "A,x,TMAX,,,,E,",
    "A,x,TMAX,1.5",
    "A,x,TMAX,1e2",
    "A,x,TMAX,1_0",
    "A,x,TMAX,+",
    "A,x,TMAX,5\x7f",
    "A,x,TMAX,−5",
    "A,x,TMAX,٥",
    "A,x,TMAX,5\xa0",
    "A,x,TMIN,9223372036854775808",
    "LOW,x,TMIN,-9223372036854775808",
    "HIGH,x,TMAX,9223372036854775807",
    "WIDE,x,TMAX,18020903002704288",
    "BIG,x,TMAX,12500000",
    "\tA\x01, 18800229 ,\x1fTMAX\t, +007 , a ,\t,c, 0700 ,extra,fields",
    "A\xa0,18810229,TMIN,-0",
    ",00000101,TMIN,-9999,,X",
    "A,1880-1-1,tmax,5",
    'A,188001011,"TMAX",5',
    '"A, annex",18800101,TMAX,5',
    "A,15821010,PRCP,trace",
    "ID,DATE,ELEMENT,VALUE",
]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Return edge-case rows for each archive table, keyed by table name."""
    rng = random.Random(1)
    observations = (
        _make_weather_rows(rng)
        + _make_faulty_series()
        + _make_edge_case_observations(rng)
    )
    return {
        "observations": observations,
        "archive_lines": _make_archive_lines(rng),
        "feed_reports": _make_feed_reports(rng),
        "obs_revisions": _make_revisions(rng, observations),
        "stations": STATIONS + NON_REPORTING_STATIONS,
        "countries": [("AA", "Aland"), ("BB", "Beland"), ("QQ", "Nowhere")],
    }


def _make_weather_rows(rng: random.Random) -> list[tuple]:
    dates = [parse_date("1987-11-20", offset) for offset in range(500)]
    for year in (1879, 1880, 1881, 1884, 1889, 1890, 1981, 1982, 1984, 1991):
        dates += [parse_date(f"{year}-02-25", offset) for offset in range(7)]
    rows = []
    for date in dates:
        baseline = (
            120 - 110 * math.cos(date.timetuple().tm_yday / 58) + rng.gauss(0, 30)
        )
        for station_index, (station_id, *_) in enumerate(STATIONS):
            for element, element_offset in (("TMIN", -45), ("TMAX", 45)):
                if rng.random() < (0.93 if station_index < 12 else 0.3):
                    spike = rng.choice((-330, 330)) if rng.random() < 0.004 else 0
                    value = round(baseline + element_offset + rng.gauss(0, 10) + spike)
                    q_flag = rng.choice(("X", "")) if rng.random() < 0.01 else None
                    rows.append(
                        make_observation(station_id, date, element, value, q_flag)
                    )
    return rows + rng.sample(rows, 300)


def _make_faulty_series() -> list[tuple]:
    def make_series(station_id, element, start_date, values):
        return [
            make_observation(station_id, parse_date(start_date, offset), element, value)
            for offset, value in enumerate(values)
            if value is not None
        ]

    pattern = list(range(20))
    return [
        *make_series(
            "stuck",
            "TMAX",
            "1969-12-29",
            [7] * 5 + [8] * 4 + [None] + [8] * 6 + [7] * 5,
        ),
        *make_series(
            "spiky", "TMIN", "1988-12-30", [0, 0, 250, 0, 249, 0, -250, 0, None, 400, 0]
        ),
        *make_series(
            "gappy",
            "TMIN",
            "1969-12-28",
            [1, None, None, None, 9, *[None] * 4, 3, None, -3],
        ),
        *make_series(
            "outage", "TMAX", "1969-11-15", [1, *[None] * 29, 1, *[None] * 30, 1]
        ),
        *make_series("copy-b", "TMAX", "1988-02-01", pattern),
        *make_series("copy-a", "TMAX", "1988-02-01", pattern),
        *make_series("copy-0", "TMAX", "1989-07-01", pattern),
        *make_series("copy-shifted", "TMAX", "1988-02-02", pattern),
        *make_series("copy-longer", "TMAX", "1988-02-01", pattern + [0]),
        *make_series("copy-short-1", "TMAX", "1988-02-01", pattern[:19]),
        *make_series("copy-short-2", "TMAX", "1988-02-01", pattern[:19]),
        *make_series("😀", "TMAX", "1988-01-01", [300] * 300),
        *make_series("￮", "TMAX", "1988-01-01", [300] * 366),
        *make_series("too-few", "TMAX", "1988-01-01", [400] * 299),
        *make_series("edges", "TMIN", "1988-01-01", [0, -1, 200, 201, 190]),
        *make_series("edges", "TMAX", "1988-01-01", [0, -1, 250, 251, 170]),
        *[
            make_observation("tiny", parse_date("1988-01-01"), "TMIN", int(n == 0))
            for n in range(2000)
        ],
        *[
            make_observation("flat", parse_date(f"{year}-06-01"), "TMAX", 5)
            for year in range(1880, 1888)
        ],
        *[
            make_observation("onion", parse_date("1988-01-01"), "TMAX", 4**power)
            for power in range(14)
        ],
        *[make_observation("onion", parse_date("1988-01-01"), "TMAX", 0)] * 20,
        make_observation("AA-rain", parse_date("1988-01-01"), "PRCP", 3),
    ]


def _make_edge_case_observations(rng: random.Random) -> list[tuple]:
    return [
        make_observation(
            rng.choice(EDGE_CASE_IDS + ["AA000000001"]),
            rng.choice(
                (
                    None,
                    parse_date("1880-02-29"),
                    parse_date("1983-12-31"),
                    parse_date("1984-01-01"),
                )
            ),
            rng.choice(
                ("TMIN", "TMAX", "TMIN", "TMAX", "tmax", "TMAX ", "PRCP", "", None)
            ),
            rng.choice((None, -9999, -25, -1, 0, 7, 30_000_000_000)),
            q_flag=rng.choice((None, None, None, "", "X")),
            s_flag=rng.choice((None, "E", "0", "a,b", "\r")),
            year=rng.choice((1880, 1984, 1985)),
        )
        for _ in range(900)
    ]


def _make_archive_lines(rng: random.Random) -> list[tuple]:
    def make_valid_lines(count):
        return [
            f"{rng.choice('ABCD')},1880010{rng.randint(1, 3)},"
            f"{rng.choice(('TMIN', 'TMAX', 'SNOW'))},{rng.randint(-3, 2)},,,E,"
            for _ in range(count)
        ]

    first_delivery = make_valid_lines(30)
    files = {
        ("main", "1879.csv"): make_valid_lines(5),
        ("main", "1880.csv"): EDGE_CASE_LINES + make_valid_lines(20),
        ("main", "1881.csv.gz"): first_delivery,
        ("main", "1882.csv"): ["GONE,x,TMIN,1"],
        ("main", "1889"): make_valid_lines(3),
        ("main", "18901.csv"): make_valid_lines(3),
        ("main", "1991.csv"): make_valid_lines(9),
        ("main", "0000.csv"): make_valid_lines(4),
        ("resent", "1881.csv.gz"): first_delivery[8:] + make_valid_lines(6),
        ("resent", "1882.csv"): ["GONE,x,PRCP,1"],
        ("resent", "1883-extra.csv"): make_valid_lines(4),
        ("keyed", "1882.csv"): make_valid_lines(4),
        ("keyed", "700"): EDGE_CASE_LINES[:12] + make_valid_lines(4),
        ("keyed", "+188.csv"): make_valid_lines(4),
        ("keyed", "_hidden.csv"): make_valid_lines(4),
        ("keyed", "1991 [copy]: 100%.bz2"): make_valid_lines(4),
        ("../year=1/ö", "1991.csv"): make_valid_lines(4),
    }
    return [
        (folder, name, line_no, line)
        for (folder, name), lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def _make_feed_reports(rng: random.Random) -> list[tuple]:
    rows = []
    for report_id in range(600):
        offset = rng.randint(0, 70)
        delay_hours = rng.choice((-1, 0, 7, 23.999, 95.999, 96, 500))
        rows.append(
            make_report(
                report_id,
                rng.choice(
                    ("AA000000001", "AA000000001", "BB-east", "new", "", "😀", "stuck")
                ),
                parse_date("1991-12-25", offset) if rng.random() < 0.95 else None,
                rng.choice(("TMIN", "TMAX", "TMIN", "TMAX", "PRCP", "tmin", None)),
                rng.choice((None, -9999, -400, 0, 1, 300, 301, 500)),
                parse_timestamp("1991-12-25", days=offset, hours=delay_hours),
                q_flag=rng.choice((None, None, None, "X")),
            )
        )
    for report_id, micros in enumerate((0, 0, 0, 1, 1, 1), start=1000):
        received_at = parse_timestamp(
            "1969-12-27", hours=48 * (report_id - 1000), microseconds=micros
        )
        rows.append(
            make_report(
                report_id, "patient", parse_date("1969-12-28"), "TMAX", 1, received_at
            )
        )
    return rows + rng.choices(rows, k=200)


def _make_revisions(rng: random.Random, observations: list[tuple]) -> list[tuple]:
    keys = [row[:3] for row in rng.sample(observations, 40) + observations[-60:]]
    keys = [key for key in keys if None not in key] + [
        ("unheard-of", parse_date("1950-05-05"), "TMIN")
    ]
    rows = [
        (
            revision_id,
            rng.choice(("insert", "update", "update", "delete", "UPDATE", "review")),
            *rng.choice(keys),
            rng.choice((None, -9999, 1, 2, 3)),
            rng.choice((None, "X")),
            parse_timestamp("1992-01-06", days=7 * rng.randint(0, 2)),
        )
        for revision_id in rng.sample(range(1000), 250)
    ]
    rows.append(
        (
            1000,
            "delete",
            "tiny",
            parse_date("1988-01-01"),
            "TMIN",
            5,
            None,
            parse_timestamp("1992-01-06"),
        )
    )
    return rows + rng.choices(rows, k=40)
