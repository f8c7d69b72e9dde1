"""The three analysis profiles of the move report.

A profile fixes how much price history a run loads, how wide the event
windows are, how the largest move is defined and what an empty or short
window reports.  ``days`` counts calendar days on each side of the event, the
event day itself excluded.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Profile:
    name: str
    releases: str  # "closed": the last four full years; "open": the same less the first and last day;
    # "quarter": one (or every) reported quarter from four years back, the current year excluded
    history_years: int  # price history loaded: as_of minus this many years to as_of
    days: int  # window: event - days .. event - 1 and event + 1 .. event + days
    move: str  # "extrema" or "span"
    min_rows: int = 3  # shortest run of a span move
    empty: str = "placeholder"  # what a window without prices reports: "placeholder" or "null"


# High-to-low moves in the four weeks around each release of the last four full years.
EXTREMA = Profile("extrema", releases="closed", history_years=4, days=28, move="extrema")
# Signed span moves strictly inside four weeks around each release.
SPAN = Profile("span", releases="open", history_years=5, days=27, move="span")
# Signed span moves in the 20 days around one quarter's releases.
SPAN21 = Profile("span21", releases="quarter", history_years=5, days=20, move="span", empty="null")
