"""Validation rules for users, videos and events.

A rule set maps each rule name to a predicate that valid rows must satisfy. A predicate that evaluates
to null fails. Values are never trimmed or case-folded.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import cache

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from vidlake.functions.numbers import parse_integer, parse_whole_number
from vidlake.functions.times import OPEN_END_EPOCH, YEAR_1, YEAR_10000
from vidlake.schemas import EVENT_TYPES

Rules = dict[str, Column]

USER_PROFILES = ("strict", "search", "warehouse")
VIDEO_PROFILES = ("basic", "warehouse")

# Regex patterns for emails in user files, emails in the warehouse, and video URLs.
EMAIL = r"\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}\b"
LOOSE_EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+.[A-Za-z]{2,6}"
URL = r"https?://(www.)?[A-Za-z0-9@:%._+~#?&/=]{2,256}\.[a-z]{2,6}\b"

# Before Java 19, ``\b`` treats any Unicode letter as a word character while ``\w`` does not.
_ASCII_WORD_BOUNDARY = r"(?:(?<=\w)(?!\w)|(?<!\w)(?=\w))"


def contains_pattern(text: Column, pattern: str) -> Column:
    """Search for a regex match using ASCII word boundaries; ``.`` matches anything but a line feed."""
    return text.rlike("(?d)" + pattern.replace(r"\b", _ASCII_WORD_BOUNDARY))


def matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern."""
    return contains_pattern(text, rf"\A(?:{pattern})\z")


@cache
def country_codes() -> tuple[str, ...]:
    """Return the JVM's ISO 3166-1 alpha-2 country codes, plus ``UK``."""
    return (*SparkContext._jvm.java.util.Locale.getISOCountries(), "UK")


def user_rules(profile: str, countries: Collection[str] | None = None) -> Rules:
    """Return the user validation rules for a profile.

    ``strict`` requires names, a known country, a 0/1 subscription and an email that fully matches the
    pattern. ``search`` also accepts a substring match for the email. ``warehouse`` requires a non-null
    id, names and country, and allows null email and subscription.
    """
    _check_profile(profile, USER_PROFILES)
    email = col("email")
    subscription = col("subscription")
    is_valid_subscription = subscription.isin("0", "1")
    if profile == "warehouse":
        return {
            **_not_null_rules("id", "fname", "lname", "country"),
            "email": email.isNull() | contains_pattern(email, LOOSE_EMAIL),
            "subscription": subscription.isNull() | is_valid_subscription,
        }
    return {
        "fname": col("fname") != "",
        "lname": col("lname") != "",
        "email": (
            matches_pattern(email, EMAIL)
            if profile == "strict"
            else contains_pattern(email, EMAIL)
        ),
        "country": _is_in(
            "country", country_codes() if countries is None else countries
        ),
        "subscription": is_valid_subscription,
    }


def user_change_rules() -> Rules:
    """Return the ``warehouse`` user rules, plus a check that the timestamp is a valid version start."""
    return {
        **user_rules("warehouse"),
        "timestamp": col("timestamp").between(0, OPEN_END_EPOCH - 1),
    }


def video_rules(profile: str) -> Rules:
    """Return the video validation rules for a profile.

    ``basic`` validates raw strings from incoming files: rows must be complete, with a whole-number id,
    an HTTP URL and a 0/1 flag. ``warehouse`` validates staged rows, whose ``id`` and ``private`` are already
    integers, and also requires a dotted hostname, a numeric creator id and an in-range creation timestamp.
    """
    _check_profile(profile, VIDEO_PROFILES)
    if profile == "basic":
        return {
            **_not_null_rules("name", "creation_timestamp", "creator_id"),
            "id": parse_whole_number(col("id")).isNotNull(),
            "url": col("url").startswith("http"),
            "private": parse_whole_number(col("private")).isin(0, 1),
        }
    return {
        **_not_null_rules("id", "name"),
        "url": contains_pattern(col("url"), URL),
        "creation_timestamp": parse_integer(col("creation_timestamp")).between(
            YEAR_1, YEAR_10000 - 1
        ),
        "creator_id": parse_integer(col("creator_id")).isNotNull(),
        "private": col("private").isin(0, 1),
    }


def event_record_rules() -> Rules:
    """Return the rules for parsed JSON records, where integer fields with a type mismatch are already null.

    A record that is not a JSON object fails only the ``json`` rule.
    """
    is_object = col("is_object")
    field_rules = {
        **_not_null_rules("user_id", "video_id", "timestamp"),
        "event": col("event").isin(*EVENT_TYPES),
    }
    return {
        "json": is_object,
        **{name: ~is_object | rule for name, rule in field_rules.items()},
    }


def _is_in(column: str, codes: Collection[str]) -> Column:
    """Build a single SQL ``IN`` expression; ``isin`` would make one JVM call per code."""
    if not codes or not all(code.isalnum() for code in codes):
        raise ValueError("expected at least one code, each made of letters and digits")
    return expr(f"{column} IN ({', '.join(map(repr, codes))})")


def _not_null_rules(*columns: str) -> Rules:
    return {column: col(column).isNotNull() for column in columns}


def _check_profile(profile: str, valid_profiles: tuple[str, ...]) -> None:
    if profile not in valid_profiles:
        raise ValueError(
            f"unknown rule set {profile!r}; choose one of {', '.join(valid_profiles)}"
        )
