"""JSON expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamps inside generated JSON keep microseconds.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
JSON_OPTIONS = {
    "timestampFormat": JSON_TIMESTAMP_FORMAT,
    "timestampNTZFormat": JSON_TIMESTAMP_FORMAT,
    "ignoreNullFields": "true",
}


def is_json_value(c: Column | str) -> Column:
    """True when the text is one JSON value with nothing after it."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), col, F.lit("]"))) == 1, F.lit(False))


def is_json_object(c: Column | str) -> Column:
    """True when the text parses as a JSON object (not an array, scalar or broken text)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.json_object_keys(col).isNotNull() & is_json_value(col)


def row_to_json(*cols: Column | str) -> Column:
    """Serialise columns as one JSON object; null fields are omitted at every depth."""
    return F.to_json(F.struct(*cols), JSON_OPTIONS)
