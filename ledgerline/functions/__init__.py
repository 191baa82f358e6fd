"""Column expressions (Column -> Column) for calendar, text and money rules.

All of them are built from Spark's own functions, so they stay inside
whole-stage generated code.
"""

from ledgerline.functions.calendar import (
    RUSSIAN_MONTH_NAMES, date_text, month_end, month_name_ru, month_start, quarter, year_third)
from ledgerline.functions.money import line_amount, sum_or_zero
from ledgerline.functions.text import bracket_label, contains_ci, equals_ci_trimmed, starts_with_ci

__all__ = [
    "RUSSIAN_MONTH_NAMES", "date_text", "month_end", "month_name_ru", "month_start", "quarter",
    "year_third", "line_amount", "sum_or_zero", "bracket_label", "contains_ci",
    "equals_ci_trimmed", "starts_with_ci",
]
