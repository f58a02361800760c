"""Column expressions used across the engine."""

from cartlens.functions.columns import (
    INFINITE_GAP_RATIO, WEEKDAY_NAMES, above, collect_id_list, gap_ratio, hour_distance,
    id_list, is_real, normalise_name, ratio, weekday_name, zero_if_undefined,
)
