"""Derived customer attributes that are not available in the source data."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, length, lit, regexp_replace, when

from tillhouse.functions.compare import trim_and_lower_ascii

# Age segments as (label, exclusive upper bound) pairs.
AGE_SEGMENTS = (("Gen Z (<25)", 25), ("Millennial (25-39)", 40), ("Gen X (40-54)", 55))
OLDEST_SEGMENT = "Boomer+ (55+)"
UNKNOWN_SEGMENT = "Unknown"

MIN_PHONE_DIGITS = 7


def full_name(first_name: str, last_name: str) -> Column:
    """Concatenate the first and last name with a space, returning null if either is null."""
    return concat(first_name, lit(" "), last_name)


def age_segment(age_column: str) -> Column:
    """Return the age segment, used as a proxy for customer tier, which the source lacks."""
    age = col(age_column)
    segment = when(age.isNull(), UNKNOWN_SEGMENT)
    for label, upper_bound in AGE_SEGMENTS:
        segment = segment.when(age < upper_bound, label)
    return segment.otherwise(OLDEST_SEGMENT)


def normalize_email(email: str) -> Column:
    """Trim and lowercase an email address for account matching; null if it has no "@"."""
    return when(col(email).contains("@"), trim_and_lower_ascii(email))


def normalize_phone(phone: str) -> Column:
    """Strip non-digits from a phone number; null if too few digits remain to identify a person."""
    digits = regexp_replace(phone, "[^0-9]", "")
    return when(length(digits) >= MIN_PHONE_DIGITS, digits)
