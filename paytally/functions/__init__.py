"""Column expressions: JSON codecs, strict number parsing, keys, ids and time."""

from paytally.functions.json_codec import (
    decode_payment_array,
    parse_summary_message,
    parse_summary_object,
    payment_message,
    summary_message,
    summary_object,
)
from paytally.functions.keys import entry_key, entry_key_parts, hash32, summary_id, uniform_int
from paytally.functions.timing import DEFAULT_GAP, interval_text, micros, plus, ts_micros

__all__ = [
    "DEFAULT_GAP",
    "decode_payment_array",
    "entry_key",
    "entry_key_parts",
    "hash32",
    "interval_text",
    "micros",
    "parse_summary_message",
    "parse_summary_object",
    "payment_message",
    "plus",
    "summary_id",
    "summary_message",
    "summary_object",
    "ts_micros",
    "uniform_int",
]
