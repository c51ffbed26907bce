"""Column helpers built only from Spark SQL built-ins, so they stay inside whole-stage codegen."""

from uptake.functions.dates import month_text, session_day, strip_space, weekday_or_sentinel
from uptake.functions.probability import (
    arithmetic_blend,
    clip,
    dampen,
    geometric_blend,
    hybrid_blend,
)

__all__ = [
    "arithmetic_blend",
    "clip",
    "dampen",
    "geometric_blend",
    "hybrid_blend",
    "month_text",
    "session_day",
    "strip_space",
    "weekday_or_sentinel",
]
