"""Row-level feature expressions that need no windows or joins."""

from hourline.functions.values import EPSILON, number


def calendar_features(ts: str = "ts") -> dict[str, str]:
    """Return a weekend flag and cyclical encodings of hour, month and weekday.

    The sine/cosine encoding keeps 23:00 adjacent to 00:00.
    """
    angles = {
        "hour": f"2 * pi() * hour({ts}) / 24",
        "month": f"2 * pi() * month({ts}) / 12",
        "dow": f"2 * pi() * weekday({ts}) / 7",
    }
    features = {
        f"{trig_func}_{unit}": f"{trig_func}({angle})"
        for unit, angle in angles.items()
        for trig_func in ("sin", "cos")
    }
    return {**features, "is_weekend": f"CAST(weekday({ts}) >= 5 AS INT)"}


def weather_features(
    temperature: str = "temperature_2m",
    humidity: str = "relative_humidity_2m",
    dew_point: str = "dew_point_2m",
    wind_speed: str = "wind_speed_10m",
    wind_direction: str = "wind_direction_10m",
) -> dict[str, str]:
    """Return weather features that affect particulate accumulation and dispersion."""
    return {
        "heat_humidity": f"{temperature} * {humidity}",
        "stagnation": f"1 / (IF({wind_speed} < 0, 0, {wind_speed}) + {number(EPSILON)})",
        "wind_u": f"-{wind_speed} * sin(radians({wind_direction}))",
        "wind_v": f"-{wind_speed} * cos(radians({wind_direction}))",
        "dewpoint_depression": f"{temperature} - {dew_point}",
    }
