"""Column expressions shared by batch and streaming jobs."""

from ordertally.functions.decode import (
    decode_orders,
    encode_orders,
    message_text,
    strip_line,
    is_blank,
)
from ordertally.functions.keys import (
    epoch_seconds,
    key_digest,
    key_text,
    row_key,
    delimited_row_key,
)
from ordertally.functions.time_buckets import utc_date, utc_hour, utc_minute
from ordertally.functions.store_form import (
    round_half_away,
    checked_int,
    to_store_form,
)

__all__ = [
    "decode_orders", "encode_orders", "message_text", "strip_line", "is_blank",
    "epoch_seconds", "key_digest", "key_text", "row_key", "delimited_row_key",
    "round_half_away", "checked_int", "to_store_form",
    "utc_date", "utc_hour", "utc_minute",
]
