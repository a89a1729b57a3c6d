"""Column-level conversions from raw transaction text to typed values."""

from clientflow.functions.conversions import (
    normalize_direction,
    to_amount,
    to_boolean,
    to_client_id,
    to_month,
    trim_spaces,
)

__all__ = ["normalize_direction", "to_amount", "to_boolean", "to_client_id", "to_month", "trim_spaces"]
