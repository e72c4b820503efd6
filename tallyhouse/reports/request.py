"""Dashboard request parameters."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date

from tallyhouse.functions.calendar import ANNUAL, DateRange
from tallyhouse.functions.text import ISO_DATE

ALL_COUNTRIES = "all"


@dataclass(frozen=True)
class Request:
    """Dashboard settings.

    ``view`` is ``quarterly`` or ``semi``; anything else is annual. The date filter applies only
    when both bounds are given. An empty ``country``, or lowercase ``all``, means no country
    filter. With ``loose_text``, name comparisons ignore case, accents and trailing spaces, as in
    many SQL collations; otherwise strings must match exactly.
    """

    view: str | None = ANNUAL
    date_from: date | str | None = None
    date_to: date | str | None = None
    country: str | None = ALL_COUNTRIES
    loose_text: bool = False

    @classmethod
    def for_period(cls, year: int, name: str, **settings) -> Request:
        """Create a request for a named period (Q1 to Q4, H1, H2 or Y) of ``year``."""
        start_date, end_date = DateRange.named(year, name)
        return cls(date_from=start_date, date_to=end_date, **settings)

    @property
    def dates(self) -> DateRange | None:
        """The date range to filter by, if any. A malformed bound raises ``ValueError``."""
        if self.date_from and self.date_to:
            return DateRange(_parse_date(self.date_from), _parse_date(self.date_to))
        return None

    @property
    def only_country(self) -> str | None:
        return self.country if self.country and self.country != ALL_COUNTRIES else None


DEFAULT_REQUEST = Request()


def _parse_date(bound: date | str) -> date:
    if isinstance(bound, date):
        return bound
    if not re.fullmatch(ISO_DATE, bound):
        raise ValueError(f"{bound!r} is not a yyyy-MM-dd date")
    return date.fromisoformat(bound)
