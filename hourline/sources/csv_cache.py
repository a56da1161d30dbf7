"""CSV cache of gap-filled series, partitioned by city and site.

Each file has a header followed by lines like `2023-03-12 05:00:00+07:00,19.6,...,velmora`: the
local time with its UTC offset, the 14 variables and the city. An empty field is a missing value.

Caches written by other tools can also be read: a flat directory of such files named
`<city>_<site_id>_raw.csv`, or `<city>_raw.csv` for a city's only site, which is assigned ID 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourline.functions import zones
from hourline.functions.values import is_finite
from hourline.operators.calendar import Calendar
from hourline.operators.frames import collect_if_small
from hourline.operators.versions import get_latest_records
from hourline.schema import SERIES_KEYS, SERIES_HOUR_KEYS, VARIABLES, double_columns_ddl
from hourline.sources.files import list_scanned_files, decode_file_uri, unescape_key
from hourline.workspace import COMMIT_MARKER_OPTIONS, exists, find, write_table

FILE_SCHEMA = f"timestamp string, {double_columns_ddl(VARIABLES)}, city string"

# The city is URL-encoded in partition directory names so that any key yields a valid path.
_PARTITION_COLUMNS = ("city_key", "site_id")
_PARTITION_SCHEMA = "city_key string, site_id bigint"
_PARTITION_CITY_EXPR = "coalesce(url_decode(city_key), '') AS city"

_TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:00:00[+-](?:[01]\d|2[0-3]):[0-5]\d"
_NUMBER_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_LINE_PATTERN = (
    rf"^{_TIME_PATTERN}(?:,(?:{_NUMBER_PATTERN})?+){{{len(VARIABLES)}}},[^,]*+\z"
)
_LOCAL_TIMESTAMP_LENGTH = len("2023-03-12 05:00:00")
_FLAT_FILENAME_PATTERN = r"/([^/]+?)(?:_(-?\d+))?_raw\.csv\z"
# Large files are read in splits, so order by split offset in KiB, then row index within the task.
_LINE_NO_EXPR = (
    "shiftleft(_metadata.file_block_start DIV 1024, 33) "
    "+ monotonically_increasing_id() % shiftleft(1L, 33) AS line_no"
)


class CacheMissError(FileNotFoundError):
    """Raised when a requested series or city has no file in the cache."""


def write_cache(
    hourly_df: DataFrame,
    calendar: Calendar,
    folder: str,
    keep_other_series: bool = True,
) -> None:
    """Write each series sorted by time, overwriting its partition.

    Other series are preserved unless `keep_other_series` is False, which overwrites the whole cache.

    Each task writes one file per series it holds. `interpolate` leaves each block of a series in
    a single task, so its output is written without another shuffle.
    """
    sorted_df = (
        calendar.attach_zone(hourly_df)
        .selectExpr(
            "*",
            "url_encode(city) AS city_key",
            f"{zones.utc_offset_minutes('ts', 'zone')} AS minutes",
        )
        .sortWithinPartitions(*_PARTITION_COLUMNS, "ts")
    )
    lines = sorted_df.selectExpr(
        f"{zones.format_with_offset('ts', 'minutes')} AS timestamp",
        *VARIABLES,
        "city",
        *_PARTITION_COLUMNS,
    )
    lines.write.partitionBy(*_PARTITION_COLUMNS).options(
        header=True,
        encoding="UTF-8",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        escapeQuotes=False,
        emptyValue="",
        partitionOverwriteMode="dynamic" if keep_other_series else "static",
        **COMMIT_MARKER_OPTIONS,
    ).csv(folder, mode="overwrite")


def read_cache(spark: SparkSession, folder: str) -> DataFrame:
    """Read a cache written by `write_cache`. Filters on the series keys use partition pruning.

    Malformed records raise an error; use `read_cache_lines` and `validate_lines` to tolerate them.
    """
    raw_df = spark.read.schema(f"{FILE_SCHEMA}, {_PARTITION_SCHEMA}").csv(
        folder, header=True, encoding="UTF-8", mode="FAILFAST"
    )
    local_ts_expr = (
        f"CAST(left(timestamp, {_LOCAL_TIMESTAMP_LENGTH}) AS TIMESTAMP_NTZ) AS ts"
    )
    return raw_df.selectExpr(_PARTITION_CITY_EXPR, "site_id", local_ts_expr, *VARIABLES)


def is_flat_cache(spark: SparkSession, folder: str) -> bool:
    """Return whether the cache uses the flat, unpartitioned layout."""
    if not exists(spark, folder):
        raise CacheMissError(f"There is no cache at {folder}; ingest first")
    return not find(spark, folder, f"{_PARTITION_COLUMNS[0]}=*")


def list_flat_files(spark: SparkSession, folder: str) -> DataFrame:
    """List each flat cache file's `path` and series keys; `site_id` is null for unparsable names."""
    return list_scanned_files(_scan_flat_cache(spark, folder)).selectExpr(
        *_series_from_filename(), "path"
    )


def read_cache_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a cache as raw lines, with the columns of the `cache_lines` table plus `path`.

    `line_no` increases within each file but is not consecutive. Files that do not map to a series
    are skipped.
    """
    line_exprs = (_LINE_NO_EXPR, "value AS csv_line", f"{decode_file_uri()} AS path")
    if not is_flat_cache(spark, folder):
        raw_df = spark.read.schema(f"value string, {_PARTITION_SCHEMA}").text(
            folder, lineSep="\n"
        )
        return raw_df.selectExpr(_PARTITION_CITY_EXPR, "site_id", *line_exprs)
    lines = _scan_flat_cache(spark, folder).selectExpr(*line_exprs)
    return lines.selectExpr(*_series_from_filename(), "*").filter("site_id IS NOT NULL")


def require_cached(
    cached_df: DataFrame, requested_df: DataFrame, report_path: str
) -> None:
    """Raise `CacheMissError` if any series or city in `requested_df` is missing from `cached_df`.

    Missing keys are written to `report_path`, and listed in the error message if there are few.
    """
    keys = requested_df.columns
    missing_df = requested_df.distinct().join(
        cached_df.select(*keys).distinct(), keys, "left_anti"
    )
    report_df = write_table(missing_df, report_path)
    if missing_count := report_df.count():
        missing_names = collect_if_small(
            report_df.selectExpr(f"concat_ws('/', {', '.join(keys)}) AS name")
        )
        details = (
            ""
            if missing_names is None
            else f": {', '.join(sorted(missing_names['name'].to_pylist()))}"
        )
        entity_label = "series" if "site_id" in keys else "cities"
        raise CacheMissError(
            f"No cache file for {missing_count} {entity_label}, listed in {report_path}{details}"
        )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Classify each line in a `kind` column and parse `ts` and the variables from valid lines.

    Headers and empty lines are `skipped`. A line is `good` if it has a valid whole-hour timestamp,
    14 fields that are empty or finite numbers, and a city matching its file's. All other lines
    are `bad`, and only those retain their `csv_line`.
    """
    trimmed = lines.selectExpr(
        "*",
        r"IF(endswith(csv_line, '\r'), left(csv_line, length(csv_line) - 1), csv_line) AS line",
    )
    is_well_formed = (
        f"line RLIKE r'{_LINE_PATTERN}' AND substring_index(line, ',', -1) = city"
    )
    # Wrap from_csv in a generator so each line is parsed once, regardless of downstream filters.
    parsed = trimmed.selectExpr(
        "*",
        f"explode(array(from_csv(IF({is_well_formed}, line, NULL), '{FILE_SCHEMA}'))) AS fields",
    )
    ts_expr = (
        f"try_cast(left(fields.timestamp, {_LOCAL_TIMESTAMP_LENGTH}) AS TIMESTAMP_NTZ)"
    )
    max_abs_expr = (
        f"greatest(0D, {', '.join(f'abs(fields.{name})' for name in VARIABLES)})"
    )
    classified = parsed.selectExpr("*", f"{ts_expr} AS ts").selectExpr(
        "*",
        f"""CASE WHEN line = '' OR startswith(line, 'timestamp,') THEN 'skipped'
                 WHEN ts IS NOT NULL AND {is_finite(max_abs_expr)} THEN 'good'
                 ELSE 'bad' END AS kind""",
    )
    return classified.selectExpr(
        *SERIES_KEYS,
        "line_no",
        "kind",
        "IF(kind = 'bad', csv_line, NULL) AS csv_line",
        "IF(kind = 'good', ts, NULL) AS ts",
        *(f"fields.{name}" for name in VARIABLES),
        *_optional_path_column(lines),
    )


def bad_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, for a quarantine table."""
    return validated_df.filter("kind = 'bad'").select(
        *SERIES_KEYS, "line_no", "csv_line", *_optional_path_column(validated_df)
    )


def latest_cached_rows(validated_df: DataFrame) -> DataFrame:
    """Deduplicate valid lines by series and hour, keeping the highest `line_no`."""
    return get_latest_records(
        validated_df.filter("kind = 'good'"), SERIES_HOUR_KEYS, "line_no", VARIABLES
    )


def _optional_path_column(lines: DataFrame) -> list[str]:
    return [name for name in lines.columns if name == "path"]


def _scan_flat_cache(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("value string").text(
        folder, lineSep="\n", recursiveFileLookup=True
    )


def _series_from_filename() -> list[str]:
    city, site = (
        f"nullif(regexp_extract(path, r'{_FLAT_FILENAME_PATTERN}', {group}), '')"
        for group in (1, 2)
    )
    site_id = f"IF({city} IS NULL, NULL, try_cast(coalesce({site}, '0') AS BIGINT))"
    return [f"{unescape_key(city)} AS city", f"{site_id} AS site_id"]
