"""Market codes from regions as producers send them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full-width Latin letters, as East Asian keyboards enter them, and the ordinary ones.
LETTERS = [chr(first + k) for first in (ord("A"), ord("a")) for k in range(26)]
FULL_WIDTH = "".join(chr(ord(letter) + 0xFEE0) for letter in LETTERS)
# Telephone codes of the markets.
TELEPHONE_CODES = {886: "TW", 62: "ID", 66: "TH", 84: "VN", 60: "MY", 63: "PH", 65: "SG", 55: "BR"}


def market_code(region: Column) -> Column:
    """Two-letter upper-case market code of a region as sent, NULL if it is none."""
    plain = F.translate(region, FULL_WIDTH, "".join(LETTERS))
    plain = F.regexp_replace(plain, r"(?U)^\s+|\s+\z", "")
    # Most regions are such a code already, and need no cleaning.
    return F.when(region.rlike(r"^[A-Z]{2}\z"), region).when(plain.rlike(r"^[A-Za-z]{2}\z"), F.upper(plain))


def market_of(region: Column) -> Column:
    """Market code of a region sent as a code or as a telephone code, which may be
    written as any decimal number (``886.0``, ``8.86E+02``); NULL if it is neither."""
    number = F.when(region.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"),
                    region.try_cast("decimal(38,18)"))
    by_telephone = F.lit(None).cast("string")
    for code, market in TELEPHONE_CODES.items():
        by_telephone = F.when(number == code, market).otherwise(by_telephone)
    return F.coalesce(market_code(region), by_telephone)
