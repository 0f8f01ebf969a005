"""Column expressions: every function takes and returns ``Column`` objects.

All of them compile to built-in Spark expressions, so they stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from tidewater.functions.codes import decode_gender, decode_status, spreadsheet_text, strip_tokens
from tidewater.functions.dates import epoch_millis_to_timestamp, epoch_millis_to_date, normalize_date
from tidewater.functions.jsonfn import is_json_object, row_to_json
from tidewater.functions.numbers import exact_subtract, parse_number, round_half_up, to_exact

__all__ = [
    "decode_gender",
    "decode_status",
    "epoch_millis_to_date",
    "epoch_millis_to_timestamp",
    "exact_subtract",
    "is_json_object",
    "normalize_date",
    "parse_number",
    "round_half_up",
    "row_to_json",
    "spreadsheet_text",
    "strip_tokens",
    "to_exact",
]
