"""State transitions in each key's event history, with skew handling for very large histories."""

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import DataFrame

from beatbook.operators.skew import detect_hot_keys, get_total_salt_buckets

_HISTORY_WINDOW = "OVER (PARTITION BY key ORDER BY time, sequence)"
_SEGMENT_WINDOW = "OVER (PARTITION BY key, time, block ORDER BY sequence)"


def state_transitions(
    events: DataFrame,
    key: str,
    state: str,
    time: str,
    sequence: str,
    hot_keys: list | None = None,
) -> DataFrame:
    """Return one row per transition: `from_state`, `to_state` and the `duration` spent in `from_state`.

    Events are ordered by `time`, a low-cardinality integer such as a month index, and then by the unique
    number `sequence`. None of the four columns may be null. The histories of `hot_keys` (detected by
    sampling unless given) are first compacted in parallel, so no task has to sort one of them in full.
    """
    events = events.select(key, state, time, sequence).toDF(
        "key", "state", "time", "sequence"
    )
    hot_keys = list(detect_hot_keys(events, "key")) if hot_keys is None else hot_keys
    non_hot_events = events.filter(~events["key"].isin(hot_keys)).selectExpr(
        "*", "false AS settled"
    )
    if not hot_keys:
        return _compute_transitions(non_hot_events)
    entries = _find_state_entries_by_segment(
        events.filter(events["key"].isin(hot_keys))
    )
    resolved_transitions = entries.filter("settled").selectExpr(
        "previous", "state", "0"
    )
    boundary_events = entries.filter("NOT settled OR is_last").select(
        *non_hot_events.columns
    )
    return _compute_transitions(non_hot_events.union(boundary_events)).union(
        resolved_transitions
    )


def _find_state_entries_by_segment(events: DataFrame) -> DataFrame:
    """Segment each history by `time` and `sequence` bucket, and keep the events that enter a new state.

    A segment's first state may continue from the previous segment, which affects its first two transitions.
    From the third entry on, a transition is `settled`: it is resolved within the segment and has zero duration.
    """
    discretizer = QuantileDiscretizer(
        inputCol="sequence",
        outputCol="block",
        numBuckets=get_total_salt_buckets(events.sparkSession),
    )
    entries = _find_state_entries(
        discretizer.fit(events).transform(events), _SEGMENT_WINDOW
    )
    return entries.selectExpr(
        "*",
        f"row_number() {_SEGMENT_WINDOW} > 2 AS settled",
        f"lead(1) {_SEGMENT_WINDOW} IS NULL AS is_last",
    )


def _find_state_entries(events: DataFrame, window: str) -> DataFrame:
    return events.selectExpr("*", f"lag(state) {window} AS previous").filter(
        "previous IS DISTINCT FROM state"
    )


def _compute_transitions(events: DataFrame) -> DataFrame:
    return (
        _find_state_entries(events, _HISTORY_WINDOW)
        .selectExpr("*", f"time - lag(time) {_HISTORY_WINDOW} AS duration")
        .filter("previous IS NOT NULL AND NOT settled")
        .selectExpr("previous AS from_state", "state AS to_state", "duration")
    )
