"""Data-quality rules: auditing and cleaning trip rows.

A row breaks a rule when the rule's comparison is true.  A comparison on a
missing value is neither true nor false, and counts as *not broken*, so a
row with a NULL passenger count is kept when it is otherwise valid.  Each
rule is wrapped in ``coalesce(rule, false)`` before rules are combined.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hackney.sources.trips import Service


def _need(col: str | None, rule: str, service: Service) -> str:
    if col is None:
        raise ValueError(f"rule {rule} does not apply to service {service.name}")
    return f"`{col}`"


# Each rule maps a service to the SQL comparison that marks a bad row.
RULES: dict[str, Callable[[Service], str]] = {
    "zero_duration": lambda s: f"`{s.pickup}` = `{s.dropoff}`",
    "negative_duration": lambda s: f"`{s.pickup}` > `{s.dropoff}`",
    "distance_nonpositive": lambda s: f"{_need(s.distance, 'distance_nonpositive', s)} <= 0",
    "distance_over_100": lambda s: f"{_need(s.distance, 'distance_over_100', s)} > 100",
    "no_passengers": lambda s: f"{_need(s.passengers, 'no_passengers', s)} = 0",
    "too_many_passengers": lambda s: f"{_need(s.passengers, 'too_many_passengers', s)} >= 10",
    "trip_time_nonpositive": lambda s: f"{_need(s.trip_time, 'trip_time_nonpositive', s)} <= 0",
    "fare_nonpositive": lambda s: f"{_need(s.fare, 'fare_nonpositive', s)} <= 0",
    "fare_over_350": lambda s: f"{_need(s.fare, 'fare_over_350', s)} > 350",
}

# The order in which broken rules are listed.
RULE_ORDER = ("zero_duration", "negative_duration", "distance_nonpositive", "distance_over_100",
              "no_passengers", "too_many_passengers", "trip_time_nonpositive",
              "fare_nonpositive", "fare_over_350")


def rule_sql(service: Service, name: str) -> str:
    """The null-safe form of one rule: true only when the comparison holds."""
    return f"coalesce({RULES[name](service)}, false)"


def rule(service: Service, name: str) -> Column:
    return F.expr(rule_sql(service, name))


def any_rule_sql(service: Service, names: tuple[str, ...]) -> str:
    return "(" + " OR ".join(rule_sql(service, n) for n in names) + ")" if names else "false"


def any_rule(service: Service, names: tuple[str, ...]) -> Column:
    return F.expr(any_rule_sql(service, names))


def ordered(names: tuple[str, ...]) -> tuple[str, ...]:
    return tuple(n for n in RULE_ORDER if n in names)


def broken_rules(service: Service, names: tuple[str, ...]) -> Column:
    """Names of the rules a row breaks, in the fixed rule order."""
    tagged = F.array(*[F.when(rule(service, n), F.lit(n)) for n in ordered(names)])
    return F.filter(tagged, lambda x: x.isNotNull())


def _years_sql(service: Service, years: tuple[int, int]) -> str:
    lo, hi = years
    t = f"`{service.pickup}`"
    return (f"({t} >= TIMESTAMP_NTZ'{lo:04d}-01-01 00:00:00' "
            f"AND {t} < TIMESTAMP_NTZ'{hi + 1:04d}-01-01 00:00:00')")


def in_years(service: Service, years: tuple[int, int], keep_null: bool) -> Column:
    """Pickup year within ``years``; written as a timestamp range so it is pushed down."""
    inside = _years_sql(service, years)
    if keep_null:
        return F.expr(f"(`{service.pickup}` IS NULL OR {inside})")
    return F.expr(inside)


def keep_flag_sql(service: Service) -> str:
    years = f"(`{service.pickup}` IS NULL OR {_years_sql(service, service.period)})"
    return f"({years} AND NOT {any_rule_sql(service, service.clean_rules)})"


def keep_flag(service: Service) -> Column:
    """True for rows that the cleaning job keeps.

    A row is dropped when its pickup year is outside the collection period
    or when it breaks any cleaning rule.  A missing pickup makes the year
    rule unknown, which, like every rule on NULL, counts as not broken.
    """
    return F.expr(keep_flag_sql(service))


def clean(df: DataFrame, service: Service) -> DataFrame:
    """Rows of ``df`` that pass the service's period and cleaning rules."""
    return df.where(keep_flag_sql(service))


def audit_scope(df: DataFrame, service: Service) -> DataFrame:
    """Rows inside the service's audit years; rows outside are left out."""
    return df.where(_years_sql(service, service.audit_years))
