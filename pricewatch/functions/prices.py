"""Price text as shown on a product card, read as whole roubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import digits_to_long, strip_ws


def parse_price_text(price_text: Column) -> Column:
    """Whole-rouble price of a card's price text, or null.

    Every rouble sign and ASCII space is deleted, white space of any kind is
    stripped from the ends, and what remains must be ASCII digits that fit a
    signed 64-bit integer. Two prices on one line therefore fuse into one
    number, while an inner newline, a no-break space, a sign, a decimal comma
    or a word gives null; ``0 ₽`` is a price of zero.
    """
    return digits_to_long(strip_ws(F.translate(price_text, "₽ ", "")))


def group_thousands(amount: Column) -> Column:
    """Whole amount with digits grouped in threes by single spaces: ``1 299 999``."""
    return F.translate(F.format_number(amount.cast("decimal(38,0)"), 0), ",", " ")
