"""Fixed lookups of the flight preparation, as native Spark expressions.

Every lookup is a finite mapping, so it is written as a literal map or an
``isin`` list that Catalyst can fold and code-generate, instead of a per-row
Python function.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-letter state and territory codes of the flight files and the state names
# the origin side of the files uses: the 50 US states, DC, four territories and
# thirteen Canadian provinces and territories (67 entries, alphabetical by code).
STATE_NAMES: dict[str, str] = {
    "AB": "Alberta, Canada",
    "AK": "Alaska",
    "AL": "Alabama",
    "AR": "Arkansas",
    "AZ": "Arizona",
    "BC": "British Columbia, Canada",
    "CA": "California",
    "CO": "Colorado",
    "CT": "Connecticut",
    "DC": "District of Columbia",
    "DE": "Delaware",
    "FL": "Florida",
    "GA": "Georgia",
    "HI": "Hawaii",
    "IA": "Iowa",
    "ID": "Idaho",
    "IL": "Illinois",
    "IN": "Indiana",
    "KS": "Kansas",
    "KY": "Kentucky",
    "LA": "Louisiana",
    "MA": "Massachusetts",
    "MB": "Manitoba, Canada",
    "MD": "Maryland",
    "ME": "Maine",
    "MI": "Michigan",
    "MN": "Minnesota",
    "MO": "Missouri",
    "MS": "Mississippi",
    "MT": "Montana",
    "NB": "New Brunswick, Canada",
    "NC": "North Carolina",
    "ND": "North Dakota",
    "NE": "Nebraska",
    "NH": "New Hampshire",
    "NJ": "New Jersey",
    "NL": "Newfoundland and Labrador, Canada",
    "NM": "New Mexico",
    "NS": "Nova Scotia, Canada",
    "NT": "Northwest Territories, Canada",
    "NU": "Nunavut Territory, Canada",
    "NV": "Nevada",
    "NY": "New York",
    "OH": "Ohio",
    "OK": "Oklahoma",
    "ON": "Ontario, Canada",
    "OR": "Oregon",
    "PA": "Pennsylvania",
    "PE": "Prince Edward Island, Canada",
    "PR": "Puerto Rico",
    "QC": "Quebec, Canada",
    "RI": "Rhode Island",
    "SC": "South Carolina",
    "SD": "South Dakota",
    "SK": "Saskatchewan, Canada",
    "TN": "Tennessee",
    "TT": "U.S. Pacific Trust Territories and Possessions",
    "TX": "Texas",
    "UT": "Utah",
    "VA": "Virginia",
    "VI": "U.S. Virgin Islands",
    "VT": "Vermont",
    "WA": "Washington",
    "WI": "Wisconsin",
    "WV": "West Virginia",
    "WY": "Wyoming",
    "YT": "Yukon Territory, Canada",
}

# Holiday periods of 2016 used as a feature, inclusive (first day, last day).
# May 1 is listed on its own, as in the original calendar of the feature.
HOLIDAY_PERIODS_2016: list[tuple[str, str]] = [
    ("2016-01-01", "2016-01-05"),  # Christmas season
    ("2016-01-13", "2016-01-20"),  # Martin Luther King Day
    ("2016-02-10", "2016-02-17"),  # Presidents' Day
    ("2016-03-18", "2016-03-29"),  # Easter
    ("2016-05-01", "2016-05-01"),  # listed with Memorial Day
    ("2016-05-25", "2016-05-31"),  # Memorial Day
    ("2016-06-29", "2016-07-06"),  # Independence Day
    ("2016-08-31", "2016-09-07"),  # Labor Day
    ("2016-11-09", "2016-11-15"),  # Veterans Day
    ("2016-11-21", "2016-11-28"),  # Thanksgiving
]

# The first time block covers the night; the others are one hour each.
NIGHT_BLOCK = "0001-0559"
FIRST_HOURLY_BLOCK = 6
LAST_HOURLY_BLOCK = 23


def expand_periods(periods: Iterable[tuple[str, str]]) -> list[str]:
    """All ``yyyy-MM-dd`` days of inclusive (first, last) periods, sorted and unique."""
    days: set[str] = set()
    for first, last in periods:
        day = _dt.date.fromisoformat(first)
        end = _dt.date.fromisoformat(last)
        while day <= end:
            days.add(day.isoformat())
            day += _dt.timedelta(days=1)
    return sorted(days)


HOLIDAY_DAYS_2016: list[str] = expand_periods(HOLIDAY_PERIODS_2016)


def time_block_labels() -> list[str]:
    """The 19 departure/arrival block labels, in code order."""
    hourly = [f"{h:02d}00-{h:02d}59" for h in range(FIRST_HOURLY_BLOCK, LAST_HOURLY_BLOCK + 1)]
    return [NIGHT_BLOCK, *hourly]


TIME_BLOCK_CODES: dict[str, int] = {label: code for code, label in enumerate(time_block_labels())}


def _as_col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def literal_map(mapping: Mapping) -> Column:
    """A literal ``MapType`` column built from a Python mapping."""
    items = []
    for key, value in mapping.items():
        items.extend([F.lit(key), F.lit(value)])
    return F.create_map(*items)


def recode(col: Column | str, mapping: Mapping, default=None) -> Column:
    """Recode a column through a finite mapping; unmatched values and NULL give ``default``.

    The mapping becomes a literal map, so the lookup is a code-generated hash
    lookup on each executor (no Python worker, no join).
    """
    looked_up = F.try_element_at(literal_map(mapping), _as_col(col))
    if default is None:
        return looked_up
    return F.coalesce(looked_up, F.lit(default))


def state_name(abbr: Column | str, names: Mapping[str, str] = STATE_NAMES) -> Column:
    """Full state name of a two-letter code (exact, case-sensitive); otherwise NULL."""
    return recode(abbr, names)


def holiday_flag(date_text: Column | str, days: Iterable[str] = HOLIDAY_DAYS_2016) -> Column:
    """1 when the ``yyyy-MM-dd`` text is a holiday-period day, else 0 (also for NULL)."""
    c = _as_col(date_text)
    return F.when(c.isin(list(days)), F.lit(1)).otherwise(F.lit(0))


def time_block_code(block: Column | str) -> Column:
    """Ordinal of a time block: '0001-0559' is 0, 'HH00-HH59' is HH-5; anything else NULL."""
    return recode(block, TIME_BLOCK_CODES)


def delay_group_code(group: Column | str) -> Column:
    """Non-negative code of a 15-minute delay class: -1 -> 13, -2 -> 14, 0..12 kept, else NULL."""
    g = _as_col(group)
    return (
        F.when(g == -1, F.lit(13))
        .when(g == -2, F.lit(14))
        .when(g.between(0, 12), g)
        .cast("int")
    )
