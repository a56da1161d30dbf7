"""Helpers for listing a scan's input files and escaping keys for use in file names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hourline.operators.frames import create_local_dataframe
from hourline.workspace import input_files

# Placeholder for the empty key; no other key escapes to it. Without it, the file name would start
# with the separator and be treated as hidden.
_EMPTY_KEY = "'%'"


def escape_key(key: str) -> str:
    """Build SQL that escapes a key for a file name. Only letters, digits and `-` stay unchanged."""
    escaped = f"url_encode({key})"
    for character, code in (("+", "%20"), ("_", "%5F"), (".", "%2E"), ("*", "%2A")):
        escaped = f"replace({escaped}, '{character}', '{code}')"
    return f"IF({key} = '', {_EMPTY_KEY}, {escaped})"


def unescape_key(name: str) -> str:
    """Build SQL that reverses `escape_key`. Names that were never escaped are left unchanged."""
    return f"IF({name} = {_EMPTY_KEY}, '', {_percent_decode(name)})"


def decode_file_uri(uri: str = "_metadata.file_path") -> str:
    """Build SQL that decodes a file URI to a plain path. Defaults to the file being read."""
    return _percent_decode(f"regexp_replace({uri}, '^file:/+', '/')")


def list_scanned_files(scan: DataFrame) -> DataFrame:
    """Return the `path` of every input file of a scan, including empty files that yield no rows."""
    uris_df = create_local_dataframe(
        scan.sparkSession, zip(input_files(scan)), "uri string"
    )
    return uris_df.selectExpr(f"{decode_file_uri('uri')} AS path")


def _percent_decode(text: str) -> str:
    return f"coalesce(try_url_decode(replace({text}, '+', '%2B')), {text})"
