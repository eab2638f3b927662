"""Column expressions that type the raw export text.

Every parser is strict: text that does not have the expected shape becomes
NULL instead of raising, and nothing is zone-shifted. All of them are plain
Catalyst expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optionally a dot followed by digits.
NUMBER_PATTERN = r"^[+-]?[0-9]+([.][0-9]+)?\z"
# A date written exactly as yyyy-MM-dd.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A time written exactly as yyyy-MM-dd HH:mm:ss.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_part(c: Column | str, type_name: str = "bigint") -> Column:
    """Whole-number part of a numeric text: ' 2.5 ' gives 2, 'abc' gives NULL.

    Spaces around the value are ignored; a value outside the target type's
    range is NULL.
    """
    text = _col(c)
    # Most values are plain digits, which reading back as the same text proves without a pattern.
    plain = text.try_cast(type_name)
    # One anchored match both checks the shape and captures the whole part;
    # text of any other shape captures '' and casts to NULL.
    whole = F.regexp_extract(F.trim(text), r"^([+-]?[0-9]+)(?:[.][0-9]+)?\z", 1)
    return F.when(plain.cast("string") == text, plain).otherwise(whole.try_cast(type_name))


def decimal_amount(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """A plain decimal number rounded half up to decimal(precision, scale).

    '-0.004' gives 0.00, '12.345' gives 12.35; '1,200.00', 'N/A' and values
    with too many integer digits give NULL.
    """
    text = F.trim(_col(c))
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(f"decimal({precision},{scale})"))


def strict_date(c: Column | str) -> Column:
    """A real calendar date written exactly yyyy-MM-dd, else NULL."""
    text = _col(c)
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def strict_timestamp_ntz(c: Column | str) -> Column:
    """A valid yyyy-MM-dd HH:mm:ss time without any zone shift, else NULL."""
    text = _col(c)
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def export_day(c: Column | str) -> Column:
    """The calendar day of a yyyyMMdd export-day text."""
    return F.try_to_date(_col(c), "yyyyMMdd")


def normalize_status(c: Column | str) -> Column:
    """Underscores become spaces, then upper case, then 'NO SHOW' becomes 'NO_SHOW'.

    Surrounding spaces are kept, so ' CONFIRMED' stays distinct.
    """
    upper = F.upper(F.replace(_col(c), F.lit("_"), F.lit(" ")))
    return F.when(upper == F.lit("NO SHOW"), F.lit("NO_SHOW")).otherwise(upper)


def map_values(c: Column | str, mapping: dict[str, str]) -> Column:
    """Replace values found in `mapping` exactly (case-sensitive); others pass through."""
    col = _col(c)
    out = None
    for source, target in mapping.items():
        out = (F.when(col == F.lit(source), F.lit(target)) if out is None
               else out.when(col == F.lit(source), F.lit(target)))
    return col if out is None else out.otherwise(col)
