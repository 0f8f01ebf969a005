"""Code-to-label decoders and text helpers used by the member export and queue report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display labels of the member gender code: 1 female, 2 male, anything else unknown.
GENDER_LABELS = {1: "女", 2: "男"}
GENDER_UNKNOWN = "未知"

# Display labels of the member status code: not activated, active, frozen, cancelled.
STATUS_LABELS = {0: "未激活", 1: "激活", 2: "冻结", 3: "注销"}

# Tier suffixes removed from owner queue names, in this order, anywhere in the name.
TIER_TOKENS = ("_vip", "_normal", "_manual")


def _int_code(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.trim(col.cast("string")).try_cast("int")


def decode_gender(code: Column | str) -> Column:
    """Gender code to label; unknown integers give the unknown label, null stays null."""
    c = _int_code(code)
    expr = F.when(c.isNull(), F.lit(None).cast("string"))
    for k, label in GENDER_LABELS.items():
        expr = expr.when(c == k, F.lit(label))
    return expr.otherwise(F.lit(GENDER_UNKNOWN))


def decode_status(code: Column | str) -> Column:
    """Status code to label; unknown integers pass through as their decimal text."""
    c = _int_code(code)
    expr = F.when(c.isNull(), F.lit(None).cast("string"))
    for k, label in STATUS_LABELS.items():
        expr = expr.when(c == k, F.lit(label))
    return expr.otherwise(c.cast("string"))


def spreadsheet_text(c: Column | str) -> Column:
    """Wrap text as ``="..."`` so spreadsheets keep leading zeros; inner quotes doubled."""
    col = F.col(c) if isinstance(c, str) else c
    return F.concat(F.lit('="'), F.replace(col, F.lit('"'), F.lit('""')), F.lit('"'))


def strip_tokens(c: Column | str, tokens: Sequence[str] = TIER_TOKENS) -> Column:
    """Remove every occurrence of each token, one token after the other."""
    col = F.col(c) if isinstance(c, str) else c
    for t in tokens:
        col = F.replace(col, F.lit(t), F.lit(""))
    return col
