"""Search-term and filter predicates on card titles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import words


def model_token(search_term: Column) -> Column:
    """Second word of a search term (``RTX 5070 Ti`` gives ``5070``); null for one word."""
    return F.get(words(search_term), 1)


def is_relevant(search_term: Column, product_name: Column, link: Column) -> Column:
    """A card is relevant when its title contains the term's model number.

    The test is a case-sensitive substring match, so a laptop or cable that
    mentions the number passes too; a card without title or link, or found by
    a one-word term, never passes.
    """
    token = model_token(search_term)
    return F.coalesce(product_name.isNotNull() & link.isNotNull() & token.isNotNull()
                      & product_name.contains(token), F.lit(False))


def like_pattern(text: Column) -> Column:
    """An ILIKE pattern matching ``text`` anywhere in a title.

    ``%`` and ``_`` in the text keep their wildcard meaning; every other
    character, backslash included, matches itself.
    """
    escaped = F.regexp_replace(F.coalesce(text, F.lit("")), r"\\", r"\\\\")
    return F.concat(F.lit("%"), escaped, F.lit("%"))


def title_matches(product_name: Column, text: Column) -> Column:
    """Case-insensitive substring match of a filter text (empty matches all).

    Only texts with wildcards need a pattern.
    """
    text = F.coalesce(text, F.lit(""))
    return (F.when(text.rlike("[%_]"), F.ilike(product_name, like_pattern(text)))
            .otherwise(F.contains(F.lower(product_name), F.lower(text))))


ANY_BRAND = "ЛЮБОЙ БРЕНД"
ANY_VRAM = "ЛЮБОЙ ОБЪЕМ"


def brand_label(brand: Column) -> Column:
    """A brand filter as messages show it: in upper case, with a text for any brand."""
    return F.when(F.coalesce(brand, F.lit("")) == "", F.lit(ANY_BRAND)).otherwise(F.upper(brand))


def vram_label(vram: Column) -> Column:
    """A memory filter as messages show it: unchanged, with a text for any size."""
    return F.when(F.coalesce(vram, F.lit("")) == "", F.lit(ANY_VRAM)).otherwise(vram)


PIECE_CHARS = 3


def title_pieces(product_name: Column) -> Column:
    """Every run of three characters in a title, in lower case, once each."""
    return F.array_distinct(F.regexp_extract_all(
        F.lower(product_name), F.lit(f"(?s)(?=(.{{{PIECE_CHARS}}}))"), F.lit(1)))


def filter_piece(text: Column) -> Column:
    """Three characters that every title matching a filter text holds.

    Null where no three characters of the text stand together without a wildcard.
    """
    runs = F.transform(F.split(F.lower(text), "[%_]"), lambda r: F.struct(F.char_length(r).alias("n"), r.alias("run")))
    longest = F.array_max(runs)
    return F.when(longest["n"] >= PIECE_CHARS, F.substring(longest["run"], 1, PIECE_CHARS))


def title_matches_literal(product_name: Column, text: str | None) -> Column | None:
    """As ``title_matches`` for a fixed filter; None when the filter is empty."""
    if not text:
        return None
    return title_matches(product_name, F.lit(text))
