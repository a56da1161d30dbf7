"""Small test tables covering the data quality issues that the jobs must handle.

All data is synthetic, including the malformed JSON and the corrupt CSV lines.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from random import Random

from hourline.config import FeatureConfig
from hourline.operators.features import feature_names
from hourline.schema import FEEDS, VARIABLES
from tests.support import at, write_landed_table

NAN, INF = math.nan, math.inf
SPECIAL_CHARS_CITY = 'Ñu o\'k\\${x}/ "é" '
HOURS = 14 * 24

# City -> (first day, last day, time zone), with days as offsets from `START_TIME`.
# Chicago has a DST transition on day 11.
CITIES = {
    "velmora": (0, 14, "Asia/Ho_Chi_Minh"),
    "Zeta": (1, 13, "America/Chicago"),
    SPECIAL_CHARS_CITY: (0, 14, "Asia/Kolkata"),
    "latecomer": (6, 14, "Europe/Berlin"),
    "one_day": (3, 3, "Australia/Lord_Howe"),
    "reversed": (9, 2, "+07:00"),
    "empty": (0, 14, "Nowhere/Land"),
}
SERIES = [
    ("velmora", 5_000_000_001),
    ("velmora", -7),
    ("velmora", 2**62 + 1),
    ("Zeta", 5_000_000_001),
    (SPECIAL_CHARS_CITY, 3),
    ("latecomer", 4),
    ("one_day", 5),
    ("reversed", 6),
    ("unlisted", 7),
]


def write_all_tables(output_dir: Path) -> None:
    """Write every test table with its rows shuffled."""
    rng = Random(11)
    builders = (cities, observations, api_responses, cache_lines, forecasts)
    for builder in (*builders, saved_models, model_terms, epoch_losses):
        rows = list(builder(rng))
        rng.shuffle(rows)
        write_landed_table(output_dir, builder.__name__, rows)


def generate_measurements(rng: Random, hour: float) -> dict[str, float]:
    """Return plausible values for all variables, with PM2.5 oscillating around the threshold."""
    values = {name: round(rng.uniform(1, 90), 1) for name in VARIABLES}
    values["pm2_5"] = round(33 + 14 * math.sin(hour / 7) + rng.gauss(0, 2), 1)
    values["wind_speed_10m"] = rng.choice([-0.1, 0.0, *[rng.uniform(0.5, 6)] * 30])
    return values


def cities(_: Random) -> Iterator[dict]:
    for city, (first_day, last_day, time_zone) in CITIES.items():
        dates = {
            "start_date": at(24 * first_day).date(),
            "end_date": at(24 * last_day).date(),
        }
        yield {"city": city, "lat": 0.0, "lon": 0.0, "tz": time_zone, **dates}


def observations(rng: Random) -> Iterator[dict]:
    ids = count(10**12)

    def reading(
        series: tuple[str, int], ts: datetime | None, delay_hours: float, **values
    ) -> dict:
        fetched_at = (ts or at(5)) + timedelta(hours=delay_hours)
        keys = {"reading_id": next(ids), "city": series[0], "site_id": series[1]}
        return {**keys, "ts": ts, "fetched_at": fetched_at, **values}

    for series_idx, series in enumerate(SERIES):
        outage_hours = range(40 * series_idx, 40 * series_idx + 25 * (series_idx % 4))
        for hour in range(-5, HOURS + 12):
            if hour in outage_hours or rng.random() < 0.03:
                continue
            for version in range(rng.choice([1] * 12 + [2, 3])):
                values = generate_measurements(rng, hour)
                for name in VARIABLES:
                    if rng.random() < 0.01 + 0.1 * version:
                        values[name] = rng.choice([None, NAN, INF, -INF, 35.4])
                if series[1] == -7:
                    values["ozone"] = None
                delay_hours = rng.choice([0.1] * 9 + [-3, 2, 48, 48.5, 130])
                num_copies = rng.choice([1, 1, 1, 3])
                yield from [
                    reading(series, at(hour), delay_hours, **values)
                ] * num_copies
        yield reading(series, None, 1, pm2_5=50.0)
        yield reading(series, at(200.5), 1, pm2_5=900.0)
        yield reading(series, at(201) + timedelta(microseconds=1), 1, pm2_5=900.0)

    for hour in range(HOURS):
        yield reading(
            ("Zeta", 20),
            at(hour),
            0.2,
            **generate_measurements(rng, hour) | {"pm2_5": None},
        )
        yield reading(("steady", 21), at(hour), 0.2, pm2_5=35.4)
    yield reading(("Zeta", 22), at(-900), 1, pm2_5=10.0)
    yield reading(("Zeta", 23), None, 1, pm2_5=10.0)
    yield reading(("Zeta", 24), at(300), 150, pm2_5=10.0)
    yield reading(("velmora", -7), at(-1500), 1, pm2_5=40.0)
    yield reading(("velmora", -7), datetime(1969, 12, 31, 23), 1, pm10=40.0)
    yield reading(("empty", 25), None, 1)
    for series, ts in [
        (("Zeta", 20), datetime(2023, 3, 12, 2, 30, 15, 500)),
        (("Zeta", 20), datetime(2022, 11, 6, 1, 30)),
        (("Zeta", 20), datetime(2022, 11, 6, 2)),
        (("latecomer", 4), datetime(2022, 10, 30, 2)),
        (("one_day", 5), datetime(2022, 10, 2, 2, 15)),
        (("one_day", 5), datetime(2022, 4, 3, 1, 45)),
        (("one_day", 5), datetime(2022, 4, 3, 1, 15)),
    ]:
        yield reading(series, ts, 1)


def api_responses(rng: Random) -> Iterator[dict]:
    ids = count(2 * 10**12)

    def response(
        series: tuple[str, int], feed: str, body: str | None, status: int | None = 200
    ):
        keys = {
            "response_id": next(ids),
            "city": series[0],
            "site_id": series[1],
            "feed": feed,
        }
        fetched_at = at(rng.randrange(400))
        return {**keys, "fetched_at": fetched_at, "http_status": status, "body": body}

    for series in SERIES:
        for feed, variables in FEEDS.items():
            for start_hour in rng.sample(range(-24, HOURS, 36), 9):
                hours = [*range(start_hour, start_hour + 48), start_hour + 0.5]
                rows = [generate_measurements(rng, hour) for hour in hours]
                hourly = {
                    "time": [f"{at(hour):%Y-%m-%dT%H:%M}" for hour in hours],
                    "extra": ["x"],
                }
                for name in variables:
                    if rng.random() > 0.05:
                        hourly[name] = [
                            r[name] if rng.random() > 0.03 else None for r in rows
                        ]
                body = json.dumps({"hourly": hourly}, indent=rng.choice([None, 1]))
                yield response(series, feed, body)

    times = '"time": ["2023-03-02T00:00", "2023-03-02T01:00"]'
    hourly_members = [
        times + ', "pm2_5": [1, 2e1], "pm10": null, "temperature_2m": "not ours"',
        '"ozone": [null, null], ' + times,
        *(
            f'{times}, "pm2_5": {bad}'
            for bad in ("[1]", "[]", '[1, "2"]', "[1, true]", '"[1, 2]"')
        ),
        *(
            f'"pm10": {bad}, {times}'
            for bad in ("[1, 1e999]", "[[1], 2]", '["NaN", 2]', "{}", "7")
        ),
        *(
            f'"time": {bad}'
            for bad in ("null", '"2023-03-02T00:00"', "{}", "[null]", "[5]")
        ),
        *(
            f'"time": ["2023-{bad}"]'
            for bad in ("02-30T00:00", "03-02T24:00", "3-2T00:00")
        ),
        *(
            f'"time": ["2023-03-02{bad}"]'
            for bad in (" 00:00", "T00:00:00", "T00:00\\n")
        ),
        '"time": ["2023-03-02T00:00", "2023-03-02T00:00"], "pm2_5": ["x"]',
        '"Time": []',
    ]
    bodies = [f'{{"hourly": {{{members}}}}}' for members in hourly_members]
    valid_body = bodies[0]
    bodies += [
        None,
        "",
        "null",
        "{}",
        "<html></html>",
        '{"hourly": []}',
        '{"hourly": 3}',
    ]
    bodies += [
        valid_body[:-1],
        f"[{valid_body}]",
        valid_body + " x",
        valid_body + valid_body,
        f"{valid_body},{valid_body}",
    ]
    bodies += [valid_body + "]}", valid_body.replace('"', "'"), f"\n {valid_body}\r\n"]
    for body in bodies:
        yield response(SERIES[0], "air", body)
    yield response(SERIES[0], "air", valid_body, status=None)
    yield response(SERIES[0], "air", valid_body, status=503)
    yield response(SERIES[0], "Air", valid_body)
    yield response(
        ("Zeta", 30), "weather", '{"hourly": {"time": [], "cloud_cover": []}}'
    )
    yield response(("Zeta", 31), "weather", "{")


def cache_lines(rng: Random) -> Iterator[dict]:
    header = ",".join(["timestamp", *VARIABLES, "city"])
    for city, site_id in SERIES:

        def line(hour: float, first_value: str | None = None) -> str:
            values = [str(value) for value in generate_measurements(rng, hour).values()]
            values[0] = values[0] if first_value is None else first_value
            return ",".join(
                [f"{at(hour)}{rng.choice(['+07:00', '-05:30'])}", *values, city]
            )

        lines = [
            header,
            *(line(hour) for hour in range(HOURS + 1) if (hour, site_id) != (200, 3)),
        ]
        if city == "velmora":
            lines += [
                "",
                "\r",
                header + "\r",
                line(3) + "\r",
                line(4) + "\r\r",
                line(HOURS + 9),
            ]
            lines += [
                line(5, number) for number in ("", "+1.5E2", "-.5", "7.", "1e-400")
            ]
            lines += [
                line(6, text)
                for text in ("NaN", "1e999", " 1", "1d", '"1"', "0x1p1", ".")
            ]
            lines += [
                line(7)[:40],
                line(8) + line(9),
                line(10).replace(",", ";"),
                line(10.5),
            ]
            lines += [line(11) + "x", line(12).replace("03-01", "02-30"), "timestamp"]
        for line_no, text in enumerate(lines, start=1):
            yield {
                "city": city,
                "site_id": site_id,
                "line_no": line_no,
                "csv_line": text,
            }
    yield {"city": "Zeta", "site_id": 40, "line_no": 1, "csv_line": header}


def forecasts(rng: Random) -> Iterator[dict]:
    ids = count(3 * 10**12)

    def forecast(
        forecaster: str, series: tuple[str, int], hour: float, predicted, actual
    ) -> dict:
        issued_at = at(hour + rng.choice([-0.5] * 8 + [-40, -48, 0.1, 60, 300]))
        keys = {
            "forecast_id": next(ids),
            "city": series[0],
            "site_id": series[1],
            "ts": at(hour),
        }
        values = {"issued_at": issued_at, "predicted": predicted, "pm2_5": actual}
        return {"forecaster": forecaster, **keys, **values}

    for forecaster, covered_series in {
        "live": SERIES[:5],
        "Legacy": SERIES[2:6],
    }.items():
        for series in covered_series:
            for hour in [*range(-20, 150), 200.5, 201.5, *range(199, HOURS), 30_000]:
                for _ in range(rng.choice([1] * 12 + [0, 2, 3])):
                    actual = generate_measurements(rng, hour)["pm2_5"]
                    values = [round(actual + rng.gauss(0, 4), 1), actual]
                    if rng.random() < 0.08:
                        edge_case_value = rng.choice([None, NAN, INF, 35.4, -3.0, 250])
                        values[rng.randrange(2)] = edge_case_value
                    num_copies = rng.choice([1, 1, 2])
                    yield from [
                        forecast(forecaster, series, hour, *values)
                    ] * num_copies
    yield forecast("single", ("nowhere", 1), 3, 12.0, 50.0)
    yield forecast("valueless", SERIES[0], 3, NAN, 50.0)
    for hour in range(12):
        yield forecast("constant", SERIES[0], hour, 20.0, 18.0)
        yield forecast(
            "two_levels", SERIES[0], hour, 10.0 + 30 * (hour % 2), 20.0 + hour
        )
        yield forecast("few", SERIES[0], hour, rng.uniform(0, 90), rng.uniform(0, 90))


def saved_models(_: Random) -> Iterator[dict]:
    for model_id in range(1, 8):
        params = {
            "alpha": 0.5,
            "learning_rate": 0.01,
            "target_mean": 30.0,
            "target_std": 11.0,
        }
        saved_at = at(9 if model_id < 3 else model_id)
        intercept = NAN if model_id == 6 else 0.02
        yield {
            "model_id": model_id,
            "saved_at": saved_at,
            "intercept": intercept,
            **params,
        }


def model_terms(rng: Random) -> Iterator[dict]:
    def term(model_id: int, feature: str, **overrides: float) -> dict:
        std = 3e7 if feature == "stagnation" else rng.uniform(20, 900)
        defaults = {"feature_mean": rng.uniform(0, 30), "feature_std": std}
        weight = rng.choice([0.0, 0.25, -0.25, rng.gauss(0, 0.3), rng.gauss(0, 0.3)])
        return {
            "model_id": model_id,
            "feature": feature,
            "weight": weight,
            **defaults,
            **overrides,
        }

    for feature in feature_names(FeatureConfig()):
        yield term(2, feature)
    for city in ("velmora", "Zeta", SPECIAL_CHARS_CITY, "never seen"):
        yield term(2, f"city_{city}", feature_mean=0.2, feature_std=0.4, weight=0.1)
    yield term(2, "city_empty", feature_mean=0.0, feature_std=0.0)
    for model_id in (1, 3, 4, 5, 6, 99):
        yield term(model_id, "pm25_lag_1")
    yield term(3, "pm25_lag_336")
    yield term(4, "wind_u", weight=INF)
    yield term(5, "pm2_5")


def epoch_losses(rng: Random) -> Iterator[dict]:
    val_losses_by_model = {
        1: [1 / (1 + epoch) for epoch in range(70)],
        2: [1 - 4e-7 * epoch for epoch in range(50)] + [1.0] * 40,
        3: [1 - 1e-9 * epoch for epoch in range(45)] + [0.1],
        4: [rng.choice([None, NAN, INF]) for _ in range(40)],
        5: [NAN, 3.0, *[4.0] * 29, 2.0, -INF, *[None] * 29],
        6: [0.5],
    }
    for model_id, val_losses in val_losses_by_model.items():
        for step, val_loss in enumerate(val_losses):
            keys = {"model_id": model_id, "epoch": step + step // 7}
            row = {
                **keys,
                "train_loss": rng.choice([0.3, 0.4, INF]),
                "val_loss": val_loss,
            }
            yield from [row] * rng.choice([1, 1, 2])
