"""Audit parameters: the review weeks and the per-country conventions."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, timedelta

# Phone-side link keys used for subscriptions without a shared id.  Most
# countries need the phone number, the platform and the keyword to agree; in
# BE the billing side only records the phone number, and in IQ the platform
# is not reliable.
DEFAULT_LINK_KEYS: tuple[str, ...] = ("msisdn", "platform", "service_identifier2")
COUNTRY_LINK_KEYS: dict[str, tuple[str, ...]] = {
    "BE": ("msisdn",),
    "IQ": ("msisdn", "service_identifier2"),
}

# Text removed everywhere from a subscription's keyword before grouping and
# linking: MY keywords carry an "ON " marker the billing side does not.
COUNTRY_KEYWORD_REMOVALS: dict[str, str] = {"MY": "ON "}


def monday_on_or_before(day: date) -> date:
    return day - timedelta(days=day.weekday())


@dataclass(frozen=True)
class WeekSpan:
    """Consecutive Monday-to-Monday UTC weeks, ``first`` to ``last`` inclusive.

    A single review week is a span with ``first == last``.
    """

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first.weekday() != 0 or self.last.weekday() != 0:
            raise ValueError("weeks start on Mondays")
        if self.last < self.first:
            raise ValueError("last week precedes first week")

    @classmethod
    def single(cls, week_start: date) -> "WeekSpan":
        return cls(week_start, week_start)

    @classmethod
    def previous_week(cls, as_of: date) -> "WeekSpan":
        """The last complete week before ``as_of``; on a Monday it ends that day."""
        end = monday_on_or_before(as_of)
        return cls.single(end - timedelta(days=7))

    @property
    def start(self) -> datetime:
        """Inclusive lower bound of the span, midnight UTC."""
        return datetime.combine(self.first, datetime.min.time())

    @property
    def end(self) -> datetime:
        """Exclusive upper bound of the span, midnight UTC."""
        return datetime.combine(self.last + timedelta(days=7), datetime.min.time())

    @property
    def last_start(self) -> datetime:
        return datetime.combine(self.last, datetime.min.time())

    @property
    def first_end(self) -> datetime:
        return datetime.combine(self.first + timedelta(days=7), datetime.min.time())

    @property
    def weeks(self) -> list[date]:
        n = (self.last - self.first).days // 7
        return [self.first + timedelta(days=7 * i) for i in range(n + 1)]

    def label(self) -> str:
        """Folder name of a one-week period, ``YYYY-MM-DD_YYYY-MM-DD``."""
        return period_label(self.start.date(), self.end.date())


def period_label(start: date, end: date) -> str:
    """``start_end`` as ISO dates, or just ``start`` when the two are equal."""
    if start == end:
        return start.isoformat()
    return f"{start.isoformat()}_{end.isoformat()}"


@dataclass(frozen=True)
class AuditConfig:
    """Conventions of the subscription platforms.

    ``sam_utc_offset_hours`` is the fixed offset of SAM account times;
    ``link_keys`` maps a country to its phone-side link keys;
    ``keyword_removals`` maps a country to text deleted from subscription
    keywords.
    """

    sam_utc_offset_hours: int = 8
    default_link_keys: tuple[str, ...] = DEFAULT_LINK_KEYS
    link_keys: dict[str, tuple[str, ...]] = field(default_factory=lambda: dict(COUNTRY_LINK_KEYS))
    keyword_removals: dict[str, str] = field(default_factory=lambda: dict(COUNTRY_KEYWORD_REMOVALS))

    def __hash__(self) -> int:
        return hash(
            (
                self.sam_utc_offset_hours,
                self.default_link_keys,
                tuple(sorted(self.link_keys.items())),
                tuple(sorted(self.keyword_removals.items())),
            )
        )
