"""Column expressions shared by the analyses.

Every helper returns a built-in Spark ``Column``: the work stays inside the
JVM and whole-stage code generation, and nothing here raises under ANSI mode.
"""

from crashlens.functions.counters import counter_or_zero, counter_value, is_whole_number
from crashlens.functions.text import (
    any_contains,
    contains_any,
    damage_level,
    death_hour,
    level_number_above,
    normal_text,
    not_in_values,
)

__all__ = [
    "any_contains",
    "contains_any",
    "counter_or_zero",
    "counter_value",
    "damage_level",
    "death_hour",
    "is_whole_number",
    "level_number_above",
    "normal_text",
    "not_in_values",
]
