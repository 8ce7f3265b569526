"""Generate a small dataset rich in edge cases. All names, readings and malformed strings are synthetic."""

import csv
import io
import json
import math
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from tests.building import make_records, write_parquet_tables

NAN = float("nan")
EDGE_CASE_SITES = make_records(
    "city state_name station_id region_code lat lon",
    [
        ("Hub", "North", "S1", "R1", 40.0, -100.0),
        ("hub ", "North", "S1", "R2", 40.0, -100.0),
        ('Say "when", now', None, "S2", "R2", 40.0, -100.0),
        ("#1 Back\\slash", "South", "S3", "R3", 40.31, -100.27),
        ("Two\nLines", "South", "S4", "R4", 40.52, -99.63),
        ("Île", "", "R1", None, 10.0, 179.93),
        ("ÎLE", "", None, "R5", 10.2, -179.96),
        ("\U0001f3d9", "South", "S5", "R6", 10.4, 179.5),
        ("ｚ", "South", "S6", "R6", 89.9, 10.0),
        ("Pole", None, "S%s{7}", "R7", 89.8, -160.0),
        ("Swapped", None, None, None, -100.0, 40.0),
        ("Adrift", None, "S2", "R8", NAN, None),
    ],
)
CITIES = [site["city"] for site in EDGE_CASE_SITES]
SERIES_MAP = make_records(
    "region_code series_id",
    [
        ("R1", "H1"),
        ("R3", "H2"),
        ("R4", "H2"),
        ("R5", "H3"),
        ("R7", "H4"),
        ("R9", "H1"),
    ],
)
FILTERS = make_records(
    "filter_id cities start_date end_date focus_city",
    [
        (1, None, None, None, "Hub"),
        (2, [], None, None, "Hub"),
        (
            3,
            ["Hub", "Hub", None, "Nowhere"],
            date(2024, 9, 1),
            date(9999, 12, 31),
            "Hub",
        ),
        (4, None, date(2024, 9, 2), date(2024, 9, 1), "Hub"),
        (5, None, date(1900, 1, 1), date(9999, 12, 31), "Energy only"),
        (6, ["Energy only", "hub "], None, None, "Energy only"),
        (7, ["HUB", None], None, None, "Hub"),
        (8, None, date(2024, 9, 25), date(2024, 12, 31), "hub "),
    ],
)
BAD_DATES = [
    None,
    "",
    "2024-02-30",
    "2024-8-1",
    " 2024-08-01",
    "2024-08-01\n",
    "2024-08-01 00:00:00",
    "08/01/2024",
]
BAD_HOURS = [
    None,
    "",
    "2024031024",
    "2024023010",
    "202403101",
    "+024031010",
    "20240310T10Z",
    "9" * 19,
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    "NaN",
    "n/a",
    "1,204",
    " 5",
    "5d",
    "1e999",
    "0x10",
    "+12.5",
    "-3e2",
    "0",
    "-0.0",
]


def write(folder: Path, seed: int = 7) -> None:
    rng = Random(seed)
    weather = _generate_weather(rng)
    tables = {
        "sites": EDGE_CASE_SITES,
        "series_map": SERIES_MAP,
        "view_filters": FILTERS,
        "weather_days": weather,
        "energy_days": _generate_energy(rng, weather),
        "station_readings": _simulate_delivery(
            rng, "reading_id", _generate_readings(rng)
        ),
        "grid_records": _simulate_delivery(
            rng, "record_id", _generate_grid_records(rng)
        ),
        "hourly_points": _simulate_delivery(
            rng, "point_id", _generate_hourly_points(rng)
        ),
        "feed_responses": _generate_responses(rng),
        "csv_files": _generate_csv_exports(rng),
        "weather_forecasts": _simulate_delivery(
            rng, "forecast_id", _generate_forecasts(rng)
        ),
    }
    write_parquet_tables(
        folder, **{name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
    )


def _maybe_edge_case(rng: Random, default, edge_cases: list, probability: float = 0.1):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _trailing_dates(end_date: date, count: int) -> list[date]:
    return [end_date - timedelta(offset) for offset in reversed(range(count))]


def _generate_weather(rng: Random) -> list[dict]:
    edge_cases = [
        None,
        NAN,
        50.0,
        60.0,
        90.0,
        130.0,
        130.1,
        -50.0,
        -50.1,
        200.0,
        201.0,
        1800.0,
    ]
    rows = []
    for city, n_days in zip(
        [*CITIES[:9], "Unlisted"],
        [420, 400, 300, 90, 90, 70, 70, 30, 1, 80],
        strict=True,
    ):
        for obs_date in _trailing_dates(date(2024, 9, 30 - len(city) % 3), n_days):
            seasonal_temp = (
                66 - 26 * math.cos(obs_date.timetuple().tm_yday / 58) + rng.gauss(0, 7)
            )
            tmax = _maybe_edge_case(rng, round(seasonal_temp, 1), edge_cases, 0.06)
            tmin = _maybe_edge_case(rng, round(seasonal_temp - 17, 1), edge_cases, 0.06)
            if city == CITIES[3]:
                tmax, tmin = 71.3, 60.1
            if n_days == 1 or rng.random() > 0.04:
                rows.append(
                    {
                        "city": city,
                        "obs_date": obs_date,
                        "tmax": tmax,
                        "tmin": None if city == "Île" else tmin,
                    }
                )
    return rows


def _generate_energy(rng: Random, weather: list[dict]) -> list[dict]:
    tmax_lookup = {
        (row["city"], row["obs_date"]): row["tmax"]
        for row in weather
        if 0 < (row["tmax"] or 0) < 120
    }
    rows = []
    for city, n_days in zip(
        [*CITIES[:6], CITIES[8], "Energy only"],
        [420, 400, 300, 90, 90, 70, 3, 20],
        strict=True,
    ):
        series_keys = [(None, "D", "East"), (None, "DF", "East"), (None, "TI", None)]
        if city == "Hub":
            series_keys += [
                ("East", "D", None),
                ("East", "NG", None),
                ("East", "TI", None),
                ("Z2", "D", ""),
            ]
        for obs_date in _trailing_dates(date(2024, 10, 1), n_days):
            for subregion, type_code, zone in rng.choices(
                series_keys, k=len(series_keys) + 2
            ):
                demand = 5000.0 + round(
                    40 * abs(tmax_lookup.get((city, obs_date), 70) - 70)
                    + rng.gauss(0, 90)
                )
                demand = _maybe_edge_case(
                    rng, demand, [None, NAN, 0.0, -demand, demand * 10], 0.04
                )
                is_fallback = city == CITIES[2] and type_code == "TI"
                rows.append(
                    {
                        "obs_date": _maybe_edge_case(rng, obs_date, [None], 0.01),
                        "city": city,
                        "region_code": _maybe_edge_case(
                            rng, f"R{len(city)}", [None, ""], 0.02
                        ),
                        "subregion": subregion,
                        "type_code": (
                            None
                            if is_fallback
                            else _maybe_edge_case(rng, type_code, ["d", None], 0.01)
                        ),
                        "report_zone": zone,
                        "demand": 1234.5 if city == CITIES[4] else demand,
                        "value_units": _maybe_edge_case(rng, "MWh", [None, ""]),
                        "feed_source": "fallback" if is_fallback else "primary",
                    }
                )
    rows.append({"city": "Undated", "region_code": "Undated", "feed_source": "primary"})
    return [
        row | {"seq": seq}
        for row, seq in zip(
            rows, rng.sample(range(-999, 10**6), len(rows)), strict=True
        )
    ]


def _simulate_delivery(rng: Random, id_column: str, rows: list[dict]) -> list[dict]:
    """Assign ids and ``received_at`` timestamps with frequent ties, then duplicate some rows."""
    for row_id, row in enumerate(rng.sample(rows, len(rows))):
        row |= {
            id_column: row_id,
            "received_at": datetime(2024, 10, rng.randint(5, 10), rng.choice([0, 23])),
        }
    return rows + rng.sample(rows, len(rows) // 8)


def _generate_date_text(rng: Random, obs_date: date) -> str | None:
    return _maybe_edge_case(
        rng, rng.choice([f"{obs_date}", f"{obs_date}T23:59:59"]), BAD_DATES
    )


def _generate_readings(rng: Random) -> list[dict]:
    return [
        {
            "station_id": rng.choice(["S1", "S2", "S3", "R1", "Unknown", None]),
            "date_text": _generate_date_text(rng, obs_date),
            "datatype": _maybe_edge_case(
                rng, rng.choice(["TMAX", "TMIN"]), ["PRCP", "tmax", "TMIN ", None]
            ),
            "reading": _maybe_edge_case(
                rng, rng.randint(-50, 380), [None, 9999, -9999, 544, 545, -455, -456]
            ),
        }
        for obs_date in _trailing_dates(date(2024, 10, 11), 16) * 25
    ]


def _generate_forecasts(rng: Random) -> list[dict]:
    return [
        {
            "station_id": rng.choice(["S1", "S2", "S4", "Unknown", None]),
            "date_text": _generate_date_text(rng, obs_date),
            "lead_days": _maybe_edge_case(rng, rng.randint(1, 3), [None]),
            "tmax": _maybe_edge_case(rng, rng.uniform(50, 90), [None, NAN, 999.9]),
            "tmin": _maybe_edge_case(rng, rng.uniform(30, 60), [None, NAN, -999.9]),
        }
        for obs_date in _trailing_dates(date(2024, 10, 15), 16) * 20
    ]


def _generate_grid_records(rng: Random) -> list[dict]:
    rows = [
        {
            "respondent": rng.choice(["R1", "R2", "R3", "Unknown", None]),
            "subregion": rng.choice([None, None, "East"]),
            "period_text": _generate_date_text(rng, obs_date),
            "type_code": _maybe_edge_case(rng, "D", ["TI", "d", None], 0.3),
            "report_zone": rng.choice([None, "East"]),
            "value_text": _maybe_edge_case(
                rng, rng.choice(["100", "100.0", "250"]), EDGE_CASE_NUMBERS, 0.4
            ),
        }
        for obs_date in _trailing_dates(date(2024, 10, 8), 12) * 40
    ]
    revised_key = {"respondent": "R1", "period_text": "2024-10-01", "type_code": "D"}
    return rows + [
        revised_key | {"value_text": rng.choice(["7", "7", "8", None])}
        for _ in range(150)
    ]


def _generate_hourly_points(rng: Random) -> list[dict]:
    """Generate hourly points spanning a month boundary and the US spring-forward DST transition."""
    rows = []
    for series_id in ("H1", "H2", "Unmapped", None):
        for hour_offset in range(13 * 24):
            hour = datetime(2024, 2, 28) + timedelta(hours=hour_offset)
            is_stuck = 258 <= hour_offset < 272
            for _ in range(
                1 if is_stuck else 0 if hour.day == 4 else rng.choice([0, 0, 1, 1, 2])
            ):
                demand = _maybe_edge_case(
                    rng, rng.randint(90, 110) * 1000, [None, 0, -7]
                )
                rows.append(
                    {
                        "series_id": series_id,
                        "hour_text": _maybe_edge_case(
                            rng, f"{hour:%Y%m%d%H}", BAD_HOURS, 0 if is_stuck else 0.05
                        ),
                        "demand": 0 if is_stuck else demand,
                        "value_units": rng.choice(
                            ["kilowatthours", "megawatthours", None]
                        ),
                    }
                )
    return rows


def _generate_response_body(rng: Random, feed: str, key: str) -> str:
    def random_value():
        return _maybe_edge_case(
            rng,
            rng.choice([rng.randint(-99, 400), "215", 20.5]),
            [*EDGE_CASE_NUMBERS, True, [1]],
            0.25,
        )

    malformed = rng.choice([[], [None, 3, "text", {}, [], ["2024100100"]]])
    dates = (
        _trailing_dates(date(2024, 7, 11), 3)
        if key == "R3"
        else _trailing_dates(date(2024, 7, 13), 3)
        + _trailing_dates(date(2024, 10, 11), 4)
    )
    if feed == "weather":
        datatypes = ("TMAX", "TMAX", "TMIN", "PRCP")
        readings = [
            {
                "date": _generate_date_text(rng, d),
                "datatype": t,
                "value": random_value(),
            }
            for d in dates
            for t in datatypes
        ]
        return json.dumps(
            {
                "results": malformed
                + readings
                + [{"date": "2024-08-01", "datatype": "TMAX", "Value": 1}]
            }
        )
    if feed == "daily":
        extras = [
            {},
            {"value_units": ""},
            {"value_units": 'M"W,h', "timezone": "East", "note": {"é": [None]}},
        ]
        records = [
            {
                "period": _generate_date_text(rng, d),
                "type": "D",
                "value": random_value(),
            }
            | extra
            for d in dates
            for extra in extras
        ]
        return json.dumps(
            {"response": {"data": malformed + records}}, ensure_ascii=False
        )
    timestamps = ["2024030923", "2024031002", "2024031002", "2024031300", *BAD_HOURS]
    first_series = {"data": malformed + [[ts, random_value()] for ts in timestamps]} | (
        {"units": "MW"} if key == "H2" else {}
    )
    return json.dumps(
        {"series": [first_series, {"units": "ignored", "data": [["2024010100", 1]]}]}
    )


def _generate_responses(rng: Random) -> list[dict]:
    pages = [
        ("weather", key, offset)
        for key in ("S1", "S2", "S3", "S4", "R1", "Unknown")
        for offset in (0, 100)
    ]
    pages += [
        ("daily", key, offset)
        for key in ("R1", "R2", "R3", "R6")
        for offset in (0, 200)
    ]
    pages += [("hourly", key, 0) for key in ("H1", "H2", "H3", "H4")]
    retry_exhausted_pages = [
        ("weather", "S2", 0),
        ("daily", "R6", 200),
        ("hourly", "H4", 0),
    ]
    rows = [
        ("daily", "R4", 0, 1, 200, "{}"),
        ("daily", "R5", 0, 2, 399, "[]"),
        ("weather", "S5", 0, 1, 200, "null"),
    ]
    for page in pages:
        first_success = 4 if page in retry_exhausted_pages else rng.randint(1, 3)
        for attempt in range(1, 5):
            body = _generate_response_body(rng, *page[:2])
            malformed = [
                (200, text)
                for text in (None, "", body[:-2], body + "<hr>", "{'a': 1}", "<html>")
            ]
            response = (
                (200, body)
                if attempt >= first_success
                else rng.choice([(None, body), (400, body), *malformed])
            )
            rows.append((*page, attempt, *response))
    return [
        row
        | {
            "response_id": index,
            "fetched_at": (
                datetime(2024, 3, 10, rng.randint(1, 3), 59, 59)
                if index
                else datetime(2024, 3, 11)
            ),
            "elapsed_ms": (
                _maybe_edge_case(rng, rng.randint(1, 20) * 50, [None])
                if index
                else None
            ),
        }
        for index, row in enumerate(
            make_records(
                "feed feed_key page_offset attempt_no http_status payload", rows
            )
        )
    ]


def _generate_csv_exports(rng: Random) -> list[dict]:
    headers = {
        "weather": [
            "date,city,tmax,tmin",
            "City,TMIN,DATE,TMAX",
            "date,city,tmax",
            "city,tmax",
        ],
        "energy": [
            "date,city,region,type,timezone,demand,value_units",
            "period,respondent,value,value_units,city,date",
            "value,demand,respondent,region,city,date",
        ],
    }
    exports = [
        (dataset, text)
        for dataset in headers
        for text in ("", "\n", headers[dataset][0])
    ]
    cities = [city for city in CITIES if "\n" not in city] + ["", '"', ","]
    dates = [
        *[text for text in BAD_DATES if "\n" not in (text or "")],
        *["2024-08-01", "2024-08-02T10:00:00"] * 12,
    ]
    for dataset, header in [
        (dataset, header) for dataset in headers for header in headers[dataset]
    ]:
        buffer, columns = io.StringIO(), header.split(",")
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
        )
        writer.writerow(columns)
        for _ in range(60):
            row = [
                rng.choice(
                    {"date": dates, "city": cities}.get(name.lower(), EDGE_CASE_NUMBERS)
                )
                for name in columns
            ]
            edge_cases = [[row, row], [row[:-1]], [[*row, "x"]], [columns], [[]]]
            writer.writerows(_maybe_edge_case(rng, [row], edge_cases, 0.25))
        exports.append(
            (
                dataset,
                (
                    buffer.getvalue().rstrip("\r\n")
                    if rng.random() < 0.5
                    else buffer.getvalue()
                ),
            )
        )
    return [
        {
            "file_id": file_id,
            "dataset": dataset,
            "file_name": f"{file_id}.csv",
            "file_text": text,
        }
        for file_id, (dataset, text) in enumerate(exports)
    ]
