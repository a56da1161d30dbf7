"""Validate the data service's JSON responses and reshape them into hourly rows.

A body is column-oriented: `{"hourly": {"time": [...], "pm2_5": [...], ...}}`, with arrays aligned
by index. It is parsed in the JVM against an explicit schema; a valid body is parsed only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourline.functions.values import is_finite
from hourline.operators.frames import aggregate
from hourline.schema import FEEDS, SERIES_KEYS, SERIES_HOUR_KEYS, VARIABLES
from hourline.sources.files import unescape_key
from hourline.sources.whole_files import read_whole_files

RESPONSE_KEYS = ("response_id", *SERIES_KEYS, "feed")
REJECTED_COLUMNS = (*RESPONSE_KEYS, "fetched_at", "http_status", "status", "body")

_RESPONSE_PATH_PATTERN = r"/city=([^/]+)/site_id=(-?\d+)/feed=([^/]+)/(-?\d+)\.json\z"
_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d\z"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', 'mismatch')"
)


def read_response_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read response bodies landed as `city=<key>/site_id=<id>/feed=<feed>/<response_id>.json`.

    Every file, even an empty one, produces a row with its `path` and the columns of the
    `api_responses` table. `response_id` is null if the path does not match this pattern.
    """
    city, site_id, feed, response_id = (
        f"nullif(regexp_extract(path, r'{_RESPONSE_PATH_PATTERN}', {group}), '')"
        for group in range(1, 5)
    )
    site_id, response_id = (
        f"try_cast({digits} AS BIGINT)" for digits in (site_id, response_id)
    )
    return read_whole_files(spark, folder).selectExpr(
        f"IF({site_id} IS NULL, NULL, {response_id}) AS response_id",
        f"{unescape_key(city)} AS city",
        f"{site_id} AS site_id",
        f"{feed} AS feed",
        "CAST(modified AS TIMESTAMP_NTZ) AS fetched_at",
        *("200 AS http_status", "CAST(content AS STRING) AS body", "path"),
    )


def check_responses(responses: DataFrame) -> DataFrame:
    """Add a validation `status` to each response, and an `hours` array of rows to valid ones.

    The status is the first that applies: `stray` (no id), `failed` (no HTTP 200, or an unknown
    feed), `bad_json`, `no_time`, `bad_time` (invalid or duplicate timestamps), `bad_values` (an
    array of the wrong length or content), `ok`. Only rejected responses keep their `body`.
    """
    payloads = responses.selectExpr("*", "sha1(body) AS marker").selectExpr(
        "*",
        *(
            f"IF(http_status = 200 AND feed = '{feed}', {_parse_body(_hourly_field_ddl(names))}, NULL) AS {feed}"
            for feed, names in FEEDS.items()
        ),
    )
    matches_schema = " OR ".join(_is_single_json_object(feed) for feed in FEEDS)
    # On a schema mismatch, reparse the body with more permissive schemas to classify the error.
    reparsed = payloads.selectExpr(
        "*",
        f"{matches_schema} AS matches",
        f"IF({matches_schema}, NULL, {_parse_body(_hourly_field_ddl(()))}) AS times_only",
        f"IF({matches_schema}, NULL, {_parse_body('')}) AS any_object",
    )
    raw_time_cases = " ".join(
        f"WHEN {_is_single_json_object(parsed_column)} THEN get({parsed_column}.items, 0).hourly.time"
        for parsed_column in (*FEEDS, "times_only")
    )
    arrays = reparsed.selectExpr(
        *responses.columns,
        "matches",
        f"matches OR {_is_single_json_object('any_object')} AS is_object",
        f"CASE {raw_time_cases} END AS stated",
        *(
            f"get({feed}.items, 0).hourly.{name} AS {name}"
            for feed, names in FEEDS.items()
            for name in names
        ),
    ).selectExpr("*", "try_cast(stated AS ARRAY<TIMESTAMP_NTZ>) AS ts")

    known_feeds = ", ".join(f"'{feed}'" for feed in FEEDS)
    status = f"""CASE
        WHEN response_id IS NULL THEN 'stray'
        WHEN NOT (http_status <=> 200 AND feed IN ({known_feeds})) THEN 'failed'
        WHEN NOT is_object THEN 'bad_json'
        WHEN stated IS NULL THEN 'no_time'
        WHEN size(array_distinct(array_compact(ts))) < size(stated)
          OR exists(stated, entry -> NOT entry RLIKE r'{_TIME_PATTERN}') THEN 'bad_time'
        WHEN NOT matches OR exists(array({", ".join(VARIABLES)}), numbers -> numbers IS NOT NULL
            AND (size(numbers) <> size(stated)
                 OR NOT {is_finite("array_min(numbers)")}
                 OR NOT {is_finite("array_max(numbers)")})) THEN 'bad_values'
        ELSE 'ok' END"""
    with_status = arrays.selectExpr(
        *responses.columns,
        f"{status} AS status",
        "ts",
        *(f"coalesce({name}, array()) AS {name}" for name in VARIABLES),
    )
    # Emit these columns from a generator to block predicate pushdown. Otherwise, each downstream
    # filter would be pushed into the expressions above and parse the body again.
    return with_status.selectExpr(
        *(name for name in responses.columns if name != "body"),
        f"""inline(array(struct(
            status,
            IF(status = 'ok', NULL, body) AS body,
            IF(status = 'ok', arrays_zip(ts, {", ".join(VARIABLES)}), NULL) AS hours)))""",
    )


def rejected_responses(checked: DataFrame) -> DataFrame:
    """Return invalid responses with their status and body, plus `path` if read from files."""
    path_columns = [name for name in checked.columns if name == "path"]
    return checked.filter("status <> 'ok'").selectExpr(*REJECTED_COLUMNS, *path_columns)


def explode_responses(checked: DataFrame) -> DataFrame:
    """Return one row per valid response and timestamp. The other feed's variables are null."""
    return checked.selectExpr(*RESPONSE_KEYS, "inline(hours)")


def explode_feed_rows(checked: DataFrame) -> DataFrame:
    """Like `explode_responses`, but with the id in `weather_response_id` or `air_response_id`."""
    id_exprs = (
        f"IF(feed = '{feed}', response_id, NULL) AS {feed}_response_id"
        for feed in FEEDS
    )
    return explode_responses(checked).selectExpr(
        *SERIES_HOUR_KEYS, *id_exprs, *VARIABLES
    )


def merge_feeds(feed_rows: DataFrame) -> DataFrame:
    """Return one row per series and timestamp, using each feed's latest response.

    A single aggregation both drops older versions and acts as a full outer join of the two feeds.
    Input and output have the schema of `explode_feed_rows`, so results can be merged again.
    """
    return aggregate(
        feed_rows,
        SERIES_HOUR_KEYS,
        *(f"max({feed}_response_id) AS {feed}_response_id" for feed in FEEDS),
        *(
            f"max_by({name}, {feed}_response_id) AS {name}"
            for feed, names in FEEDS.items()
            for name in names
        ),
    )


def _hourly_field_ddl(variables: tuple[str, ...]) -> str:
    array_fields = "".join(f", {name}: array<double>" for name in variables)
    return f"hourly: struct<time: array<string>{array_fields}>, "


def _parse_body(fields_ddl: str) -> str:
    """Build SQL that parses the body as the first element of an array ending in a sentinel.

    On its own, `from_json` stops after the first value and ignores any trailing text.
    The sentinel is the body's own hash, so the body cannot contain it.
    """
    wrapped = """concat('{"items":[', body, ',{"end_of_body":"', marker, '"}]}')"""
    schema = f"items array<struct<{fields_ddl}end_of_body: string>>, mismatch string"
    return f"from_json({wrapped}, '{schema}', {_STRICT_JSON_OPTIONS})"


def _is_single_json_object(parsed_column: str) -> str:
    items = f"{parsed_column}.items"
    return (
        f"({parsed_column}.mismatch IS NULL AND size({items}) <=> 2 "
        f"AND get({items}, 0) IS NOT NULL AND get({items}, 1).end_of_body <=> marker)"
    )
