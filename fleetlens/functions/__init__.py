"""Shared column expressions used across the operators."""

from fleetlens.functions.columns import (
    day_of,
    guarded_div,
    hour_start,
    major_version,
    name_key,
    rtrim_name,
    whole_seconds_between,
    xml_escape,
)

__all__ = [
    "day_of",
    "guarded_div",
    "hour_start",
    "major_version",
    "name_key",
    "rtrim_name",
    "whole_seconds_between",
    "xml_escape",
]
