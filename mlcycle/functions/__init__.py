"""Column expressions shared by the operators (all JVM-side built-ins)."""

from mlcycle.functions.columns import (
    as_utc_timestamp_literal, day_end, is_finite, label_by_cut, md5_bucket,
    parse_duration_us, rule_prediction, utc_day,
)
