"""Scalar column helpers: run stamps and key predicates."""

from histloom.functions.keys import key_equal, key_not_null, key_null_safe
from histloom.functions.stamps import end_time, flag, label, ntz, open_end, run_clock

__all__ = [
    "end_time",
    "flag",
    "key_equal",
    "key_not_null",
    "key_null_safe",
    "label",
    "ntz",
    "open_end",
    "run_clock",
]
