"""Fitting drifting sources to a fixed target schema.

Two flavours share one rule set:

* DataFrame level (``pack_extra_columns``, ``stringify_nested``,
  ``add_missing_columns``, ``conform_schema``): the source is a DataFrame
  whose columns drift from the target's.
* JSON level (``json_object``, ``json_overflow``): the source is JSON text
  whose top-level keys drift; the object is read as a ``map<string,variant>``
  so any key set is handled without schema inference.

Names are compared case-sensitively at the top level.  Fields the target
lacks are kept as one JSON object (sorted keys, null fields omitted), so no
non-null field is lost.  Everything compiles to built-in expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.jsonfn import JSON_OPTIONS

OVERFLOW_COLUMN = "cd_maps"

# One JSON string; taken whole, so that nothing inside it is changed.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


# Read when an expression is built: a repeated key keeps its last value instead of making the text unreadable.
REPEATED_KEYS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Whole numbers that a variant would round.  They are read as strings with a mark, which is taken off again.
_LONG = r"\d{39}"
_MARK = "\\u0001whole:"
_BEFORE_LONG = rf'\G((?:{_STRING}|[^"\d-]++|-?\d{{1,38}}+(?!\d)|(?<=\.)\d++|-?\d++(?=[.eE])|-(?!\d))*+)(-?\d{{39,}}+)'


def _as_schema(target: T.StructType | str) -> T.StructType:
    return target if isinstance(target, T.StructType) else T.StructType.fromDDL(target)


def pack_extra_columns(df: DataFrame, target: T.StructType | str, into: str = OVERFLOW_COLUMN) -> Column:
    """JSON text of the columns the target lacks (sorted by name, nulls omitted).

    An incoming overflow column counts as one more extra field.  With no
    extra columns at all the result is null; all-null extras give ``{}``.
    """
    names = set(_as_schema(target).fieldNames())
    extras = sorted(c for c in df.columns if c not in names or c == into)
    if not extras:
        return F.lit(None).cast("string")
    return F.to_json(F.struct(*[F.col(f"`{c}`") for c in extras]), JSON_OPTIONS)


def stringify_nested(df: DataFrame, structs: bool = False) -> DataFrame:
    """Top-level arrays and maps (and structs when asked) become JSON text, in one select."""
    kinds = (T.ArrayType, T.MapType) + ((T.StructType,) if structs else ())
    return df.select(
        *[
            F.to_json(F.col(f"`{f.name}`"), JSON_OPTIONS).alias(f.name)
            if isinstance(f.dataType, kinds)
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def add_missing_columns(df: DataFrame, target: T.StructType | str) -> DataFrame:
    """Append the target's missing columns as typed nulls (an array stays an array)."""
    have = set(df.columns)
    missing = [f for f in _as_schema(target).fields if f.name not in have]
    return df.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in missing])


def conform_schema(
    df: DataFrame,
    target: T.StructType | str,
    into: str = OVERFLOW_COLUMN,
    structs: bool = False,
    align: bool = False,
) -> DataFrame:
    """Fit ``df`` to the target's columns without losing extra fields.

    Shared columns are kept; columns the target lacks are packed into ``into``
    (always present); arrays and maps become JSON text; missing target columns
    are added as typed nulls.  With ``align=True`` the result has exactly the
    target's columns in the target's order, cast to its types (plus ``into``),
    as positional inserts need.
    """
    schema = _as_schema(target)
    names = set(schema.fieldNames())
    kinds = (T.ArrayType, T.MapType) + ((T.StructType,) if structs else ())
    shared = [
        F.to_json(F.col(f"`{f.name}`"), JSON_OPTIONS).alias(f.name)
        if isinstance(f.dataType, kinds)
        else F.col(f"`{f.name}`")
        for f in df.schema.fields
        if f.name in names and f.name != into
    ]
    base = df.select(*shared, pack_extra_columns(df, schema, into).alias(into))
    out = add_missing_columns(base, schema)
    if align:
        cols = [F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields if f.name != into]
        out = out.select(*cols, F.col(into))
    return out


def json_object(text: Column | str) -> Column:
    """JSON object text as ``map<string,variant>``; null for arrays, scalars or broken text.

    Use it with the ``REPEATED_KEYS`` setting where documents may repeat a key.
    """
    col = F.col(text) if isinstance(text, str) else text
    marked = F.when(col.rlike(_LONG), F.regexp_replace(col, _BEFORE_LONG, rf'$1"\{_MARK}$2"')).otherwise(col)
    return F.try_variant_get(F.try_parse_json(marked), "$", "map<string,variant>")


def _json_key(k: Column) -> Column:
    quoted = F.to_json(F.array(k))
    return F.substring(quoted, F.lit(2), F.length(quoted) - F.lit(2))


def drop_null_fields(json: Column) -> Column:
    """Compact JSON text without the null fields of its objects, at every depth; nulls in arrays stay."""
    without = F.regexp_replace(json, rf"{_STRING}:null(?=[,}}])|({_STRING})", "$1")
    # What is left of them are commas next to a brace or another comma.
    return F.regexp_replace(without, rf"({_STRING})|(?<=[{{,]),|,(?=,*\}})", "$1")


def json_overflow(obj: Column, exclude: Sequence[str]) -> Column:
    """JSON text of every top-level field outside ``exclude`` whose value is not null.

    Keys are sorted by code point, values keep their JSON values and nested
    objects drop null fields; ``{}`` when nothing is left; null when ``obj``
    is null (the text was not a JSON object).
    """
    excluded = F.array(*[F.lit(n) for n in exclude]) if exclude else F.array().cast("array<string>")
    kept = F.map_filter(obj, lambda k, v: ~F.array_contains(excluded, k) & ~F.is_variant_null(v))
    members = F.transform(
        F.array_sort(F.map_keys(kept)),
        lambda k: F.concat(_json_key(k), F.lit(":"), F.to_json(F.element_at(kept, k))),
    )
    text = drop_null_fields(F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}")))
    return F.when(obj.isNotNull(), F.regexp_replace(text, rf'"\{_MARK}(-?\d+)"', "$1"))
