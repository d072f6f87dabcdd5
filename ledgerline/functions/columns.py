"""Scalar column expressions: age groups, customer lifetime, activity flag, money."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def age_group(age: Column) -> Column:
    """Mart age groups: < 25 '18-24', < 35 '25-34', < 45 '35-44', < 55 '45-54', else '55+'.

    Minors land in '18-24' and a null age in '55+'.
    """
    return (
        F.when(age < 25, "18-24")
        .when(age < 35, "25-34")
        .when(age < 45, "35-44")
        .when(age < 55, "45-54")
        .otherwise("55+")
    )


def customer_lifetime_days(registration_date: Column, last_active: Column, as_of) -> Column:
    """Days from registration to `as_of`; null when the user was never active."""
    return F.when(last_active.isNotNull(), F.datediff(as_date(as_of), registration_date)).cast("int")


def is_active(last_active: Column, as_of, days: int = 30) -> Column:
    """Active within the last `days` days of `as_of`; a null date is inactive."""
    return F.coalesce(last_active >= F.date_sub(as_date(as_of), days), F.lit(False))


def money_total(amount: Column) -> Column:
    """Sum of a money column, 0 when there is nothing to add, as decimal(20,2)."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(20,2)")


def money_average(total: Column, count: Column) -> Column:
    """total / count rounded half up to cents, 0 when count is 0, as decimal(10,2)."""
    exact = F.try_divide(total.cast("decimal(20,2)"), count.cast("decimal(20,0)"))
    return F.coalesce(F.round(exact, 2), F.lit(0)).cast("decimal(10,2)")


def ntz_lit(value: _dt.datetime) -> Column:
    """A wall-clock literal as timestamp_ntz, built from text so no time zone applies."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def run_timestamp(value: _dt.datetime | None = None) -> Column:
    """The run's clock as timestamp_ntz: a fixed value when given, else the query start."""
    if value is None:
        return F.localtimestamp()
    return ntz_lit(value)
