"""Reusable DataFrame operators that the trace analyses are composed of."""

from tracelens.operators.aggregates import (
    approx_quantiles,
    cohort_means,
    nearest_rank_quantiles,
    rate_table,
)
from tracelens.operators.rows import (
    all_present,
    drop_incomplete_rows,
    filter_event_types,
    filter_present,
)
from tracelens.operators.scans import cut_sequences, scan
from tracelens.operators.sequences import (
    classify_transitions,
    consecutive_pairs,
    first_per_key,
    hot_keys,
    state_intervals,
    time_in_state,
)

__all__ = [
    "all_present",
    "approx_quantiles",
    "classify_transitions",
    "cohort_means",
    "consecutive_pairs",
    "cut_sequences",
    "drop_incomplete_rows",
    "filter_event_types",
    "filter_present",
    "first_per_key",
    "hot_keys",
    "nearest_rank_quantiles",
    "rate_table",
    "scan",
    "state_intervals",
    "time_in_state",
]
