"""Calendar expressions used by the monthly reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Nominative Russian month names, January to December.
RUSSIAN_MONTH_NAMES = (
    "Январь", "Февраль", "Март", "Апрель", "Май", "Июнь",
    "Июль", "Август", "Сентябрь", "Октябрь", "Ноябрь", "Декабрь",
)


def month_start(day: Column) -> Column:
    """First day of the month, as a date."""
    return F.trunc(day, "month")


def month_end(day: Column) -> Column:
    """Last day of the month."""
    return F.last_day(day)


def month_name_ru(day: Column) -> Column:
    """Nominative Russian month name.

    A literal lookup, because locale-aware formatting gives the genitive
    form ("января") for a Russian locale.
    """
    names = F.array(*[F.lit(name) for name in RUSSIAN_MONTH_NAMES])
    return F.element_at(names, F.month(day))


def quarter(day: Column) -> Column:
    return F.quarter(day)


def year_third(day: Column) -> Column:
    """Four-month third of the year: 1 for January-April, 2 for May-August, 3 after."""
    return ((F.month(day) + F.lit(3)) / F.lit(4)).cast("int")


def date_text(day: Column) -> Column:
    """Day.month.year text, for example 04.07.2015."""
    return F.date_format(day, "dd.MM.yyyy")
