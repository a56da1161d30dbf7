"""Measured variable names, series key columns and table schemas."""

from collections.abc import Iterable

# Variables provided by the data service's two feeds, in their documented order.
WEATHER_VARIABLES = (
    "temperature_2m",
    "relative_humidity_2m",
    "dew_point_2m",
    "surface_pressure",
    "wind_speed_10m",
    "wind_direction_10m",
    "precipitation",
    "cloud_cover",
    "boundary_layer_height",
    "shortwave_radiation",
)
AIR_VARIABLES = ("pm2_5", "pm10", "nitrogen_dioxide", "ozone")
VARIABLES = WEATHER_VARIABLES + AIR_VARIABLES
FEEDS = {"weather": WEATHER_VARIABLES, "air": AIR_VARIABLES}

TARGET = "pm2_5"
MODEL_INPUTS = (*WEATHER_VARIABLES, TARGET)

SERIES_KEYS = ("city", "site_id")
SERIES_HOUR_KEYS = (*SERIES_KEYS, "ts")
FORECAST_SERIES_KEYS = ("forecaster", *SERIES_KEYS)
FORECAST_HOUR_KEYS = (*FORECAST_SERIES_KEYS, "ts")


def double_columns_ddl(names: Iterable[str]) -> str:
    """Return a DDL string that declares each name as a double column."""
    return ", ".join(f"{name} double" for name in names)


SERIES_SCHEMA = "city string, site_id bigint"
SERIES_HOUR_SCHEMA = f"{SERIES_SCHEMA}, ts timestamp_ntz"

TABLE_SCHEMAS = {
    "cities": (
        "city string, city_name string, lat double, lon double, tz string, "
        "start_date date, end_date date"
    ),
    "observations": (
        f"reading_id bigint, {SERIES_HOUR_SCHEMA}, {double_columns_ddl(VARIABLES)}, fetched_at timestamp_ntz"
    ),
    "api_responses": (
        f"response_id bigint, {SERIES_SCHEMA}, feed string, fetched_at timestamp_ntz, "
        "http_status int, body string"
    ),
    "cache_lines": f"{SERIES_SCHEMA}, line_no bigint, csv_line string",
    "forecasts": (
        f"forecast_id bigint, forecaster string, {SERIES_HOUR_SCHEMA}, issued_at timestamp_ntz, "
        "predicted double, pm2_5 double"
    ),
    "saved_models": (
        "model_id bigint, saved_at timestamp_ntz, alpha double, learning_rate double, "
        "intercept double, target_mean double, target_std double"
    ),
    "model_terms": (
        "model_id bigint, feature string, feature_mean double, feature_std double, weight double"
    ),
    "epoch_losses": "model_id bigint, epoch bigint, train_loss double, val_loss double",
}
