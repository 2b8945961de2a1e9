"""Reporting weeks and months, and expressions that map dates to them."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    """A date range, inclusive at both ends."""

    first: date
    last: date

    @classmethod
    def weeks_ending(cls, end_date: date, weeks: int) -> Period:
        return cls(end_date - timedelta(weeks=weeks, days=-1), end_date)

    @classmethod
    def month(cls, label: str) -> Period:
        year, month = int(label[:4]), int(label[4:])
        return cls(
            date(year, month, 1), date(year, month, calendar.monthrange(year, month)[1])
        )

    @classmethod
    def spanning(cls, *periods: Period) -> Period:
        return cls(
            min(period.first for period in periods),
            max(period.last for period in periods),
        )

    def until(self, end_date: date) -> Period:
        return Period(self.first, min(self.last, end_date))

    def overlaps(self, other: Period) -> bool:
        return self.first <= other.last and other.first <= self.last

    def without(self, other: Period) -> list[Period]:
        """Return the non-empty parts of this period before and after ``other``."""
        day = timedelta(days=1)
        parts = self.until(other.first - day), Period(
            max(self.first, other.last + day), self.last
        )
        return [part for part in parts if part.first <= part.last]

    def covers(self, column: str) -> Column:
        """Check whether a date or timestamp is in the period. Supports predicate pushdown."""
        end_exclusive = self.last + timedelta(days=1)
        return F.expr(
            f"`{column}` >= DATE '{self.first}' AND `{column}` < DATE '{end_exclusive}'"
        )

    def week_endings(self) -> Column:
        """Return an array of the period's week-ending dates."""
        first_week_end = self.first + timedelta(days=6)
        return F.sequence(
            F.lit(first_week_end), F.lit(self.last), F.expr("INTERVAL 7 DAYS")
        )


def months_ending(day: date, count: int) -> tuple[str, ...]:
    """Return ``yyyyMM`` labels for the ``count`` months through ``day``'s month, oldest first."""
    end = day.year * 12 + day.month
    return tuple(
        f"{index // 12}{index % 12 + 1:02}" for index in range(end - count, end)
    )


def week_ending(day: Column | str, data_week: date) -> Column:
    """Return the week-ending date for ``day``, where weeks end on ``data_week``'s weekday."""
    return F.date_add(day, F.pmod(F.datediff(F.lit(data_week), day), 7))


def weeks_between(start_date: Column | str, end_date: Column | str) -> Column:
    """Return the number of weeks from ``start_date`` to ``end_date``, rounded down."""
    return F.floor(F.datediff(end_date, start_date) / 7).cast("int")


def is_on_or_before(column: str, cutoff_date: date) -> Column:
    """Check whether a date or timestamp is on or before ``cutoff_date``."""
    return F.col(column) < F.lit(cutoff_date + timedelta(days=1))


def month_label(day: Column | str) -> Column:
    """Format a date as ``yyyyMM``."""
    return F.lpad((F.year(day) * 100 + F.month(day)).cast("string"), 6, "0")


def format_data_week(compact_date: Column | str) -> Column:
    """Reformat a ``yyyyMMdd`` string as ``yyyy-MM-dd``."""
    year, month, day = (
        F.substring(compact_date, *part) for part in ((1, 4), (5, 2), (7, 2))
    )
    return F.concat(year, F.lit("-"), month, F.lit("-"), day)


def parse_compact_date(column: str) -> Column:
    """Parse a ``yyyyMMdd`` string as a date, returning null for invalid input."""
    return F.when(
        F.col(column).rlike(r"^\d{8}$"), format_data_week(column).try_cast("date")
    )
