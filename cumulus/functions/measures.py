"""Column expressions for derived counts and dashboard ratios.

Every ratio is a ratio of sums over a slice (world, group, country or
location), never a mean of per-row ratios.  A zero denominator yields NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four cumulative measures the growth figures are reported for.
GROWTH_MEASURES = ("active", "confirmed", "deaths", "recovered")


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def daily_growth(current: Column, previous: Column) -> Column:
    """Growth against the previous day: coalesce(current / previous, 1) - 1."""
    return F.coalesce(ratio(current, previous), F.lit(1.0)) - F.lit(1.0)


def weekly_growth(current: Column, week_before: Column) -> Column:
    """Compound daily growth over seven rows; NULL when the ratio is negative."""
    r = F.coalesce(ratio(current, week_before), F.lit(1.0))
    return F.when(r >= 0, F.pow(r, F.lit(1.0 / 7.0)) - F.lit(1.0))


def positivity(cases: Column, tests: Column) -> Column:
    """Share of tests that were positive; NULL without tests."""
    return ratio(cases, tests)


def presumed_recovered(lag_confirmed: Column, confirmed: Column,
                       recovered: Column, deaths: Column) -> Column:
    """Cases older than the horizon that are not recorded as resolved, floored at 0."""
    return F.greatest(F.least(lag_confirmed, confirmed) - recovered - deaths, F.lit(0))


def active_cases(confirmed: Column, deaths: Column, recovered: Column,
                 presumed: Column | None = None) -> Column:
    """Active cases; net of presumed recoveries when given.  Not floored."""
    active = confirmed - deaths - recovered
    return active if presumed is None else active - presumed
