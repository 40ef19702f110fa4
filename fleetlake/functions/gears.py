"""Parsing of gear values, which vehicles report as names or as numbers in various formats."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, octet_length, when

# Maps gear names to their integer codes.
NAMED_GEARS = {"reverse": -1, "neutral": 0}

_DECIMAL_NUMBER = (
    r"\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)


def parse_rounded_int(text: Column) -> Column:
    """Parse an ASCII decimal, rounding half away from zero; null if invalid or outside int32."""
    is_single_digit = (octet_length(text) == 1) & text.between("0", "9")
    # Exact rounding needs a decimal cast. Check as a double first to exclude extreme exponents.
    magnitude = F.abs(text.try_cast("double"))
    return (
        when(is_single_digit, text.try_cast("int"))
        .when(~text.rlike(_DECIMAL_NUMBER), None)
        .when(magnitude < 0.25, 0)
        .when(magnitude < 2.0**32, text.try_cast("decimal(38,0)").try_cast("int"))
    )


def parse_named_gear(text: Column) -> Column:
    """Map a gear name to its code, ignoring case and surrounding spaces; null if unrecognized."""
    return coalesce(
        *[
            when(text.rlike(rf"\A\p{{Zs}}*+(?i:{name})\p{{Zs}}*+\z"), number)
            for name, number in NAMED_GEARS.items()
        ]
    )


def gear_number(text: Column) -> Column:
    """Parse a gear as an integer, without range validation; null if missing or unparseable."""
    return coalesce(parse_rounded_int(text), parse_named_gear(text))


def is_unparseable_gear(text: Column) -> Column:
    """Check whether a gear is non-null but cannot be mapped to an integer, such as PARK."""
    return text.isNotNull() & gear_number(text).isNull()
