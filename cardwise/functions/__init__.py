"""Column expressions shared by the operators: parsing, calendar rules, scoring math, templates."""

from cardwise.functions.parsing import (
    is_blank,
    parse_age,
    parse_amount,
    parse_amount_plain,
    parse_date,
    parse_timestamp,
)
from cardwise.functions.calendar import (
    WEEKDAYS,
    nth_weekday_delivery,
    same_day_delivery,
    week_of_month,
)
from cardwise.functions.scoring import idf, recency_weight
from cardwise.functions.text import render_template

__all__ = [
    "WEEKDAYS",
    "idf",
    "is_blank",
    "nth_weekday_delivery",
    "parse_age",
    "parse_amount",
    "parse_amount_plain",
    "parse_date",
    "parse_timestamp",
    "recency_weight",
    "render_template",
    "same_day_delivery",
    "week_of_month",
]
