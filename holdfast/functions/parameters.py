"""Parsing of the dashboard's raw request parameters.

These functions take columns, so the same logic handles a table of requests and a single request.
For a single request the arguments are literals, which Spark constant-folds into filters that are
pushed down to the scan. A null result means that the parameter applies no filter.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.text import empty_as_null, parse_integer
from holdfast.functions.times import subtract_days

# Options in the dashboard's filter menus. Age band bounds are inclusive.
DEFAULT_TIMEFRAME = 30
TIMEFRAMES = (7, 30, 90, 365)
SUBSCRIPTION_TYPES = ("Basic", "Standard", "Premium")
AGE_BANDS = {"18-30": (18, 30), "31-50": (31, 50), "51+": (51, None)}
CLASS_LABELS = ("0", "1")

# Integers are clamped to this magnitude so that adding them cannot overflow.
_MAX_EXACT_INTEGER = 2**53


def integer_parameter(raw: Column) -> Column:
    """Parse and clamp an integer of any length, allowing a sign and surrounding spaces."""
    value = parse_integer(F.trim(raw), "double")
    return (F.signum(value) * F.least(F.abs(value), F.lit(_MAX_EXACT_INTEGER))).cast(
        "long"
    )


def timeframe_start(reference_time: Column, raw_days: Column) -> Column:
    """Return the start of the timeframe, using the default if ``raw_days`` is null or invalid."""
    return subtract_days(
        reference_time,
        F.coalesce(integer_parameter(raw_days), F.lit(DEFAULT_TIMEFRAME)),
    )


def normalize_case(raw: Column) -> Column:
    """Lowercase a subscription type or search term for case-insensitive matching."""
    return F.lower(empty_as_null(raw))


def parse_age_band(raw: Column) -> Column:
    """Return the age band if it exactly matches a menu option, otherwise null."""
    return F.when(raw.isin(*AGE_BANDS), raw)


def in_age_band(age: Column, band: str) -> Column:
    """Build a range predicate on ``age`` that can be pushed down to the scan."""
    min_age, max_age = AGE_BANDS[band]
    return age >= min_age if max_age is None else age.between(min_age, max_age)


def age_band(age: Column) -> Column:
    """Return the band containing ``age``, or null for a minor."""
    return F.coalesce(*[F.when(in_age_band(age, band), band) for band in AGE_BANDS])


def searchable_columns() -> dict[str, Column]:
    """Return the lowercased prediction columns required by `matches_search`."""
    return {"folded_id": F.lower("customer_id"), "plan": F.lower("subscription_type")}


def matches_search(lowercase_term: Column) -> Column:
    """Check whether the id or subscription type contains the term. Wildcards are not supported."""
    return F.col("folded_id").contains(lowercase_term) | F.col("plan").contains(
        lowercase_term
    )
