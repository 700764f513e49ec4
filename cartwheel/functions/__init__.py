"""Column expressions shared by the operators. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from cartwheel.functions.columns import (
    day_of,
    line_value,
    month_of,
    quarter_of,
    ratio,
)
from cartwheel.functions.parsing import parse_field, parses

__all__ = ["day_of", "line_value", "month_of", "quarter_of", "ratio", "parse_field", "parses"]
