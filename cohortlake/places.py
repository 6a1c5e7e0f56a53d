"""Grouping keys that identify a place, and the default exclusions for filtered counts."""

from types import MappingProxyType

CITY = ("city",)
FULL_PLACE = ("country", "state", "city")

# States and cities excluded by default from the counts per country, state and city.
EXCLUDED_PLACES = MappingProxyType({"state": ("ca",), "city": ("Chicago Park",)})
