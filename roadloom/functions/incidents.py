"""Row-level labels and flags for incident sightings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadloom.functions.common import lookup_label

# Maps the API's icon codes to incident categories.
CATEGORY_BY_ICON = {
    1: "Accident",
    2: "Fog",
    3: "Dangerous conditions",
    4: "Rain",
    5: "Ice",
    6: "Jam",
    7: "Lane closed",
    8: "Road closed",
    9: "Road works",
    10: "Wind",
    11: "Flooding",
    14: "Broken down vehicle",
}

# The API's delay magnitudes. Only 1 to 3 are ordinal; 4 is not more severe than 3.
MAGNITUDE_LABELS = {1: "Minor", 2: "Moderate", 3: "Major", 4: "Undefined"}
GRADED_MAGNITUDES = (1, 3)


def category_from_icon(icon: Column) -> Column:
    """Map an icon code to its incident category."""
    return lookup_label(icon, CATEGORY_BY_ICON, "Unknown")


def magnitude_label(magnitude: Column | str = "magnitude") -> Column:
    """Return the display name for a delay magnitude."""
    return lookup_label(magnitude, MAGNITUDE_LABELS, "Unknown")


def is_road_closure(category: Column | str = "category") -> Column:
    """Check whether the category is a full road closure (case-insensitive)."""
    return F.lower(category) == "road closed"


def is_active(observed_at: Column, start: Column, end: Column) -> Column:
    """Check whether an incident was active at `observed_at`. Assumes it was if either bound is null."""
    return start.isNull() | end.isNull() | observed_at.between(start, end)


def join_road_numbers(roads: Column) -> Column:
    """Join an array of road numbers into a comma-separated string, or return null if the result is empty."""
    return F.nullif(F.array_join(roads, ", "), F.lit(""))


def split_road_numbers(text: Column | str = "road_numbers") -> Column:
    """Split a comma-separated string into an array of distinct, non-empty road numbers."""
    tokens = F.transform(F.split(text, ","), lambda token: F.trim(token))
    return F.array_distinct(F.array_remove(tokens, ""))
