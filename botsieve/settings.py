"""Detector settings: window length, rule limits, watermark and registry lifetimes.

All limits are strict: a rule fires when a counter is *greater than* its limit.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# Names of the three bot rules, in the order they are reported.
RULE_EVENTS = "events"
RULE_CLICK_VIEW = "click_view"
RULE_CATEGORIES = "categories"
ALL_RULES = (RULE_EVENTS, RULE_CLICK_VIEW, RULE_CATEGORIES)

# Registry names and key prefixes.
STATISTICS_SET = "statistics"
BOTS_SET = "bots"
STAT_PREFIX = "stat_"
BOT_PREFIX = "bot_"
TOPIC = "bot-logs"


@dataclass(frozen=True)
class DetectorSettings:
    """One detector profile.

    window_s is both the window length and its slide (tumbling windows).
    watermark_s is the allowed lateness of event time in streaming runs.
    stat_ttl_s and bot_ttl_s are the lifetimes of registry entries.
    rules lists the enabled rules among ALL_RULES; an empty tuple flags nothing.
    """

    window_s: int = 10
    event_limit: int = 10
    click_view_limit: int = 3
    category_limit: int = 10
    watermark_s: int = 10
    stat_ttl_s: int = 600
    bot_ttl_s: int = 600
    rules: tuple[str, ...] = field(default=ALL_RULES)

    def with_(self, **changes) -> "DetectorSettings":
        return replace(self, **changes)

    @property
    def window(self) -> str:
        return f"{int(self.window_s)} seconds"

    @property
    def watermark(self) -> str:
        return f"{int(self.watermark_s)} seconds"


DEFAULT = DetectorSettings()
# Limits the daily report uses: a day of traffic is judged far more strictly.
DAILY = DetectorSettings(window_s=86_400, event_limit=5, click_view_limit=1, category_limit=4,
                         stat_ttl_s=259_200, bot_ttl_s=259_200)
