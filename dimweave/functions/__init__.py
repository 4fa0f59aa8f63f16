"""Column-level helpers built only from Spark's built-in expressions."""

from dimweave.functions.bands import QUALITY_BANDS, QUALITY_LABELS, band, round_half_up
from dimweave.functions.bits import active_within, activity_bits, age_mask, low_bits_string, popcount_low
from dimweave.functions.ids import decimal_text
from dimweave.functions.periods import next_period, previous_period
from dimweave.functions.time import event_day, event_time_problem, event_time_valid

__all__ = [
    "QUALITY_BANDS",
    "QUALITY_LABELS",
    "active_within",
    "activity_bits",
    "age_mask",
    "band",
    "decimal_text",
    "event_day",
    "event_time_problem",
    "event_time_valid",
    "low_bits_string",
    "next_period",
    "popcount_low",
    "previous_period",
    "round_half_up",
]
