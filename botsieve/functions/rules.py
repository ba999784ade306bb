"""Bot rules as boolean column expressions.

All limits are strict. The click/view rule fires when a window has no views, or when
the whole-number quotient of clicks by views exceeds its limit; the quotient uses
integer division guarded by ``nullif`` so a zero never reaches the divisor.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from botsieve.settings import (ALL_RULES, DEFAULT, RULE_CATEGORIES, RULE_CLICK_VIEW, RULE_EVENTS,
                               DetectorSettings)


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_quotient(numerator: str | Column, denominator: str | Column) -> Column:
    """floor(numerator / denominator) for counts; null when the denominator is 0."""
    d = F.nullif(_c(denominator), F.lit(0))
    n = _c(numerator)
    return F.call_function("div", n - F.pmod(n, d), d)


def event_rule(events: str | Column = "event_count", limit: int | Column = 10) -> Column:
    """More events than the limit."""
    return _c(events) > limit


def click_view_rule(clicks: str | Column = "click_count", views: str | Column = "view_count",
                    limit: int | Column = 3) -> Column:
    """No views, or the whole-number quotient of clicks by views over the limit."""
    quotient_over = F.coalesce(whole_quotient(clicks, views) > limit, F.lit(False))
    return (_c(views) == 0) | quotient_over


def category_rule(categories: str | Column = "category_count", limit: int | Column = 10) -> Column:
    """More distinct categories than the limit."""
    return _c(categories) > limit


def rule_columns(settings: DetectorSettings = DEFAULT, events="event_count", clicks="click_count",
                 views="view_count", categories="category_count") -> dict[str, Column]:
    """Each rule's boolean column, keyed by rule name, with the settings' limits."""
    return {
        RULE_EVENTS: event_rule(events, settings.event_limit),
        RULE_CLICK_VIEW: click_view_rule(clicks, views, settings.click_view_limit),
        RULE_CATEGORIES: category_rule(categories, settings.category_limit),
    }


def any_rule(rules: list[Column]) -> Column:
    """True when at least one rule holds; an empty list matches nothing."""
    return reduce(or_, rules, F.lit(False))


def _extra(extra: dict[str, Column | str] | None) -> dict[str, Column]:
    """Caller-supplied rules: name to a boolean Column or SQL text over the window columns."""
    return {name: (F.expr(rule) if isinstance(rule, str) else rule)
            for name, rule in (extra or {}).items()}


def is_bot(settings: DetectorSettings = DEFAULT, extra: dict[str, Column | str] | None = None,
           **cols) -> Column:
    """True when an enabled rule, or any caller-supplied rule, fires."""
    rc = rule_columns(settings, **cols)
    chosen = [rc[name] for name in ALL_RULES if name in settings.rules]
    return any_rule(chosen + [F.coalesce(c, F.lit(False)) for c in _extra(extra).values()])


def rules_fired(settings: DetectorSettings = DEFAULT,
                extra: dict[str, Column | str] | None = None, **cols) -> Column:
    """Names of the rules that fire: enabled built-in rules in the order events,
    click_view, categories, then caller-supplied rules in the order given."""
    rc = rule_columns(settings, **cols)
    named = [(name, rc[name]) for name in ALL_RULES if name in settings.rules]
    named += list(_extra(extra).items())
    if not named:
        return F.array().cast("array<string>")
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in named]),
                    lambda x: x.isNotNull())
