"""Column expressions used by the operators."""

from tickerlake.functions.clock import date_as_timestamp, market_time, month_key
from tickerlake.functions.numeric import is_present, nan_to_null, round_half_away, safe_div
from tickerlake.functions.text import (
    EXCHANGE_CODES,
    SECURITY_TYPES,
    canonical_symbol,
    decode_exchange,
    is_flag,
    is_footer,
    security_type,
    strip,
)

__all__ = [
    "EXCHANGE_CODES",
    "SECURITY_TYPES",
    "canonical_symbol",
    "date_as_timestamp",
    "decode_exchange",
    "is_flag",
    "is_footer",
    "is_present",
    "market_time",
    "month_key",
    "nan_to_null",
    "round_half_away",
    "safe_div",
    "security_type",
    "strip",
]
