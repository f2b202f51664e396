"""Features read from a product title: brand, graphics series, Ti flag, memory.

The same expressions serve catalogue reports, model training and scoring, so
a title always yields the same features wherever it is read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import WS

# Brands recognised in titles, in priority order: the first one whose lower-case
# form occurs anywhere in the lower-cased title wins, written as listed here.
BRANDS = ("MSI", "Palit", "Gigabyte", "ASUS", "INNO3D", "KFA2", "ZOTAC", "Colorful")
OTHER_BRAND = "Other"

# Graphics series recognised in titles; the leftmost occurrence wins.
SERIES = ("4060", "5070", "5080", "5090")
UNKNOWN_SERIES = "Unknown"

# Memory size when the title states none: a number followed by upper-case ГБ.
DEFAULT_VRAM_GB = 8
VRAM_PATTERN = rf"([0-9]+){WS}*ГБ"

# ``ti`` as a separate word of the lower-cased title.
TI_PATTERN = rf"(\A|{WS})ti({WS}|\z)"

FEATURE_COLUMNS = ("brand", "series", "is_ti", "vram_gb")


def brand(name: Column, brands: tuple[str, ...] = BRANDS, other: str = OTHER_BRAND) -> Column:
    lowered = F.lower(name)
    return F.coalesce(*[F.when(lowered.contains(b.lower()), F.lit(b)) for b in brands],
                      F.lit(other))


def series(name: Column, known: tuple[str, ...] = SERIES, unknown: str = UNKNOWN_SERIES) -> Column:
    return F.coalesce(F.regexp_substr(name, F.lit("|".join(known))), F.lit(unknown))


def vram_gb(name: Column, default: int = DEFAULT_VRAM_GB) -> Column:
    return F.coalesce(F.regexp_extract(name, VRAM_PATTERN, 1).try_cast("int"), F.lit(default))


def is_ti(name: Column) -> Column:
    return F.coalesce(F.lower(name).rlike(TI_PATTERN), F.lit(False)).cast("int")


def title_feature_columns(name: Column) -> dict[str, Column]:
    """The four features of a title, as a ``withColumns`` mapping."""
    return {"brand": brand(name), "series": series(name),
            "is_ti": is_ti(name), "vram_gb": vram_gb(name)}
