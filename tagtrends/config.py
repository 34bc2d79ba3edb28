"""Rule set shared by every job.

The values below are the trend report's fixed vocabulary.  They are plain
data so that a caller can pass a different rule set without touching code.
"""

from __future__ import annotations

from dataclasses import dataclass

# Spellings of the main epidemic tag that are folded into CANONICAL_TAG; the
# same list is the feed's keyword list.  "ー" is U+30FC.  "covid19-virus" has no
# leading '#', so as a hashtag alias it can never match.
MAIN_TAG_ALIASES = (
    "#covid19",
    "#covid",
    "#coronavirus",
    "#covid-19",
    "#covid_19",
    "#covidー19",
    "#covid2019",
    "covid19-virus",
    "#covid__19",
)
CANONICAL_TAG = "#covid19"

# One trailing character from this set is removed from a hashtag.
TRAILING_PUNCTUATION = (",", ".", "!", "?", ":", "-", ")")

# Hashtags that are never counted (compared in lower case by the standard
# and fused cleaners, exactly by the lenient one).
STOP_TAGS = ("#breaking", "#watch")

# A token containing any of these is not a hashtag ("…" is U+2026).
REJECT_SUBSTRINGS = ("…", "@")

# A token ending in this suffix, in any case, is rejected by the standard and
# fused cleaners.  It catches an 'RT' repost marker fused onto the previous word.
REJECT_SUFFIX = "rt"

# Severity classes of the map: strict lower bounds of levels 1..7.
SEVERITY_THRESHOLDS = (100, 500, 2000, 5000, 15000, 50000, 100000)
# Colour of levels 0..7, lowest first.
SEVERITY_COLOURS = (
    "#FFEDA0",
    "#FED976",
    "#FEB24C",
    "#FD8D3C",
    "#FC4E2A",
    "#E31A1C",
    "#BD0026",
    "#800026",
)
# Range label of levels 0..7; the dash is U+2013.
SEVERITY_LABELS = (
    "0–100",
    "100–500",
    "500–2000",
    "2000–5000",
    "5000–15000",
    "15000–50000",
    "50000–100000",
    "100000+",
)

# Text put in place of a missing case figure in region lookups.
NO_DATA = "No Data"


@dataclass(frozen=True)
class CleanerRules:
    """Parameters of the hashtag cleaners."""

    aliases: tuple[str, ...] = MAIN_TAG_ALIASES
    canonical: str = CANONICAL_TAG
    punctuation: tuple[str, ...] = TRAILING_PUNCTUATION
    stop_tags: tuple[str, ...] = STOP_TAGS
    reject_substrings: tuple[str, ...] = REJECT_SUBSTRINGS
    reject_suffix: str = REJECT_SUFFIX
    min_length: int = 2


DEFAULT_RULES = CleanerRules()

PROFILES = ("standard", "fused", "lenient")
