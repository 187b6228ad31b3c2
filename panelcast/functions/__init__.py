"""Column expressions shared by the operators: the number rule, the CSV field
grammar of the wide layout, and the poverty formulas."""

from panelcast.functions.numbers import NUMBER_PATTERN, is_number, parse_number

__all__ = [
    "NUMBER_PATTERN",
    "is_number",
    "parse_number",
]
