"""Formatting and normalization of company numbers, addresses and contacts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmroll.functions.text import trim_white_space

ICO_WIDTH = 8
MIN_PHONE_DIGITS = 9


def format_ico(ipo: Column) -> Column:
    """Format a registration number as an ICO, zero-padded or truncated to eight characters."""
    return F.lpad(ipo.cast("string"), ICO_WIDTH, "0")


def _join_non_empty(separator: str, *parts: Column | str) -> Column:
    return F.array_join(F.array_remove(F.array(*parts), ""), separator)


def format_address() -> Column:
    """Format an address on one line, e.g. 'Hlavná 12/3A, 811 01 Bratislava, Bratislava I, SK'.

    A non-null ``formatted_address`` is used as is, even if empty. Returns '' if no part is set.
    """
    house_number = _join_non_empty(
        "/", F.col("reg_number").cast("string"), "building_number"
    )
    street_line = F.trim(
        _join_non_empty(" ", "street", F.btrim(house_number, F.lit("/")))
    )
    city_line = F.trim(_join_non_empty(" ", "postal_code", "municipality"))
    return F.coalesce(
        "formatted_address",
        _join_non_empty(", ", street_line, city_line, "district", "country"),
    )


def normalize_email(email: Column | str) -> Column:
    """Trim and lowercase a manually entered email, or return null if it has no '@'."""
    return F.when(F.contains(email, F.lit("@")), F.lower(trim_white_space(email)))


def normalize_phone(phone: Column | str) -> Column:
    """Return the digits of a manually entered phone number, or null if there are too few."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits)
