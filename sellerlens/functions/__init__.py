"""Column expressions: calendar parts and lead times, haversine distance, labels."""

from sellerlens.functions.calendar import (
    as_date,
    calendar_parts,
    day,
    day_diff,
    month_key,
    months_between_keys,
    next_month_key,
    ntz,
)
from sellerlens.functions.geo import EARTH_RADIUS_KM, haversine_km
from sellerlens.functions.labels import (
    CATEGORY_LABEL_OVERRIDES,
    STATE_NAMES,
    VALID_STATE_CODES,
    category_label,
    state_name,
)

__all__ = [
    "CATEGORY_LABEL_OVERRIDES",
    "EARTH_RADIUS_KM",
    "STATE_NAMES",
    "VALID_STATE_CODES",
    "as_date",
    "calendar_parts",
    "category_label",
    "day",
    "day_diff",
    "haversine_km",
    "month_key",
    "months_between_keys",
    "next_month_key",
    "ntz",
    "state_name",
]
