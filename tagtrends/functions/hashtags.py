"""The three hashtag cleaners as Spark Column expressions.

A token is a piece of post text between single spaces.  Each cleaner first
decides whether a token is a hashtag at all and then normalises it:

* ``standard`` - validity tests on the raw token, then one trailing
  punctuation mark removed, then alias spellings of the main tag folded.
* ``fused``    - the same tests, then *either* alias folding *or*
  punctuation stripping, never both (so ``#COVID19,`` stays ``#COVID19``).
* ``lenient``  - no suffix test and a case-sensitive stop list, then strip
  and fold like ``standard``.

All functions return Column expressions evaluated inside the JVM, so cleaning
stays in whole-stage code generation with no Python worker involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagtrends.config import DEFAULT_RULES, PROFILES, CleanerRules


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_breaks_to_spaces(text: Column | str) -> Column:
    """Replace CR and LF by spaces, so a line break ends a token."""
    return F.translate(_col(text), "\r\n", "  ")


def split_tokens(text: Column | str) -> Column:
    """Split on single spaces only; empty tokens are kept (``a  b`` has three)."""
    return F.split(_col(text), " ", -1)


def post_token_array(text: Column | str) -> Column:
    """Tokens of a post text: line breaks become spaces, then split."""
    return split_tokens(line_breaks_to_spaces(text))


def strip_trailing_punctuation(tok: Column, rules: CleanerRules = DEFAULT_RULES) -> Column:
    """Remove one final character when it is a trailing punctuation mark."""
    last = F.substring(tok, -1, 1)
    return F.when(last.isin(*rules.punctuation),
                  F.substring(tok, F.lit(1), F.length(tok) - 1)).otherwise(tok)


def fold_aliases(tok: Column, rules: CleanerRules = DEFAULT_RULES) -> Column:
    """Map any alias spelling of the main tag, in any case, to the canonical tag."""
    return F.when(F.lower(tok).isin(*rules.aliases), F.lit(rules.canonical)).otherwise(tok)


def _not_contains_any(tok: Column, parts: tuple[str, ...]) -> Column:
    cond = F.lit(True)
    for part in parts:
        cond = cond & ~tok.contains(part)
    return cond


def is_valid_hashtag(tok: Column, profile: str = "standard",
                     rules: CleanerRules = DEFAULT_RULES) -> Column:
    """True when the raw token counts as a hashtag under ``profile``.

    The cheap prefix test comes first so that most tokens fail at once.
    """
    _check_profile(profile)
    cond = (tok.startswith("#")
            & (F.length(tok) >= rules.min_length)
            & _not_contains_any(tok, rules.reject_substrings))
    if profile == "lenient":
        return cond & ~tok.isin(*rules.stop_tags)
    lowered = F.lower(tok)
    return (cond
            & ~lowered.endswith(rules.reject_suffix)
            & ~lowered.isin(*rules.stop_tags))


def normalise_hashtag(tok: Column, profile: str = "standard",
                      rules: CleanerRules = DEFAULT_RULES) -> Column:
    """The cleaned form of a token already known to be valid."""
    _check_profile(profile)
    if profile == "fused":
        return F.when(F.lower(tok).isin(*rules.aliases), F.lit(rules.canonical)).otherwise(
            strip_trailing_punctuation(tok, rules))
    return fold_aliases(strip_trailing_punctuation(tok, rules), rules)


def clean_hashtag(tok: Column, profile: str = "standard",
                  rules: CleanerRules = DEFAULT_RULES) -> Column:
    """The cleaned hashtag, or null when ``profile`` drops the token."""
    return F.when(is_valid_hashtag(tok, profile, rules), normalise_hashtag(tok, profile, rules))


def rejection_reason(tok: Column, rules: CleanerRules = DEFAULT_RULES) -> Column:
    """First standard test a ``#`` token fails, or null when it is kept.

    Reasons in test order: ``too_short``, ``ellipsis``, ``mention``,
    ``rt_suffix``, ``stop_word``.
    """
    lowered = F.lower(tok)
    ellipsis, mention = rules.reject_substrings[0], rules.reject_substrings[1]
    return (F.when(F.length(tok) < rules.min_length, F.lit("too_short"))
            .when(tok.contains(ellipsis), F.lit("ellipsis"))
            .when(tok.contains(mention), F.lit("mention"))
            .when(lowered.endswith(rules.reject_suffix), F.lit("rt_suffix"))
            .when(lowered.isin(*rules.stop_tags), F.lit("stop_word")))


def keyword_match(tok: Column, rules: CleanerRules = DEFAULT_RULES) -> Column:
    """True when a token, lower-cased, is a tracked keyword, before or after
    removing one final punctuation mark."""
    lowered = F.lower(tok)
    return lowered.isin(*rules.aliases) | strip_trailing_punctuation(lowered, rules).isin(
        *rules.aliases)


def _check_profile(profile: str) -> None:
    if profile not in PROFILES:
        raise ValueError(f"unknown cleaner profile {profile!r}; expected one of {PROFILES}")
