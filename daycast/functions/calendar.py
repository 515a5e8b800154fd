"""Regular calendars: slot numbers and slot times."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, functions as F

_UNIT_SECONDS = {"DAY": 86400, "HOUR": 3600, "MINUTE": 60}


def ntz(value: dt.datetime | dt.date | str) -> Column:
    """A wall-clock timestamp literal (TIMESTAMP_NTZ), folded by the optimizer."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def as_date(value: dt.datetime | dt.date | str) -> dt.date:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.datetime):
        return value.date()
    return value


@dataclass(frozen=True)
class Calendar:
    """A regular index of ``n`` slots of ``amount`` ``unit`` from ``start``.

    Both bounds given to :meth:`daily` / :meth:`from_bounds` are floored to the
    slot and included. A timestamp belongs to the slot containing it.
    """

    start: dt.datetime
    n: int
    unit: str = "DAY"
    amount: int = 1

    @staticmethod
    def daily(first_day, last_day) -> "Calendar":
        """Days from ``first_day`` to ``last_day``; instants are floored to midnight."""
        return Calendar.from_bounds(first_day, last_day, "DAY", 1)

    @staticmethod
    def from_bounds(start, end, unit: str = "DAY", amount: int = 1) -> "Calendar":
        unit = unit.upper()
        if unit not in _UNIT_SECONDS:
            raise ValueError(f"unsupported calendar unit {unit!r}")
        if amount < 1:
            raise ValueError("calendar step must be at least 1")
        if isinstance(start, str):
            start = dt.datetime.fromisoformat(start)
        if isinstance(end, str):
            end = dt.datetime.fromisoformat(end)
        if start is None or end is None:
            raise ValueError("calendar bounds must be set")
        if not isinstance(start, dt.datetime):
            start = dt.datetime(start.year, start.month, start.day)
        if not isinstance(end, dt.datetime):
            end = dt.datetime(end.year, end.month, end.day)
        step = _UNIT_SECONDS[unit] * amount
        midnight = dt.datetime(start.year, start.month, start.day)
        start_f = midnight + dt.timedelta(
            seconds=((start - midnight).total_seconds() // step) * step
        )
        span = (end - start_f).total_seconds()
        if span < 0:
            raise ValueError("calendar end is before its start")
        n = int(span // step) + 1
        return Calendar(start_f, n, unit, amount)

    @property
    def step(self) -> dt.timedelta:
        return dt.timedelta(seconds=_UNIT_SECONDS[self.unit] * self.amount)

    @property
    def end(self) -> dt.datetime:
        """Start of the last slot."""
        return self.start + (self.n - 1) * self.step

    @property
    def stop(self) -> dt.datetime:
        """First instant after the calendar."""
        return self.start + self.n * self.step

    @property
    def first_day(self) -> dt.date:
        return self.start.date()

    @property
    def last_day(self) -> dt.date:
        return self.end.date()

    def contains(self, ts: Column) -> Column:
        """Row filter on the raw time column, so it reaches the file scan."""
        return (ts >= ntz(self.start)) & (ts < ntz(self.stop))

    def slot_of(self, ts: Column) -> Column:
        """Slot number of a timestamp inside the calendar.

        Built from the date and the time-of-day fields of the wall-clock
        value, so no session time zone (and no daylight-saving shift) is
        involved.
        """
        days = F.date_diff(F.to_date(ts), F.lit(self.first_day))
        step = _UNIT_SECONDS[self.unit] * self.amount
        if step == 86400 and self.start.time() == dt.time(0):
            return days.cast("int")
        offset = self.start.hour * 3600 + self.start.minute * 60 + self.start.second
        seconds = (
            days.cast("long") * F.lit(86400)
            + F.hour(ts) * F.lit(3600)
            + F.minute(ts) * F.lit(60)
            + F.second(ts)
            - F.lit(offset)
        )
        return F.floor(seconds / F.lit(step)).cast("int")

    def slot_time(self, t: Column) -> Column:
        """Start of slot ``t`` as a wall-clock timestamp."""
        return F.timestamp_add(self.unit, t * F.lit(self.amount), ntz(self.start))

    def slot_day(self, t: Column) -> Column:
        """Calendar date of slot ``t``."""
        if self.unit == "DAY" and self.amount == 1:
            return F.date_add(F.lit(self.first_day), t)
        return F.to_date(self.slot_time(t))

    def future_day(self, step: Column) -> Column:
        """Date of forecast step ``h`` (1 = the slot after the last one)."""
        return self.slot_day(F.lit(self.n - 1) + step)
