"""Reports about staff."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.joins import not_exists, not_in
from ledgerline.sources import Tables


def _day_invoices(t: Tables, day) -> DataFrame:
    day = day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))
    return t.invoices.where(F.col("invoice_date") == F.lit(day)).select("salesperson_person_id")


def _salespeople(t: Tables) -> DataFrame:
    return t.people.where(F.col("is_salesperson")).select("person_id", "full_name")


def idle_salespeople(t: Tables, day="2015-07-04") -> DataFrame:
    """Salespeople with no invoice on ``day`` (NOT EXISTS rules: null salespeople exclude no one)."""
    return not_exists(_salespeople(t), _day_invoices(t, day), "person_id", "salesperson_person_id")


def idle_salespeople_not_in(t: Tables, day="2015-07-04") -> DataFrame:
    """Salespeople whose id is NOT IN the day's invoice salespeople, with SQL's null rules.

    A null among the day's salespeople empties the result; no invoice on the
    day keeps every salesperson.
    """
    return not_in(_salespeople(t), "person_id", _day_invoices(t, day), "salesperson_person_id")
