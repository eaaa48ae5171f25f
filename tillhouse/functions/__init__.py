"""Column expressions shared by the operators: parsing, money and text."""

from tillhouse.functions.money import (
    cents,
    cents_to_eur,
    mean_cents_half_up,
)
from tillhouse.functions.parse import (
    parse_bool,
    parse_double,
    parse_int,
    parse_iso_date,
)
from tillhouse.functions.time import hours_between, micros_between, ntz_literal, wall_micros

__all__ = [
    "cents",
    "cents_to_eur",
    "hours_between",
    "micros_between",
    "ntz_literal",
    "wall_micros",
    "mean_cents_half_up",
    "parse_bool",
    "parse_double",
    "parse_int",
    "parse_iso_date",
]
