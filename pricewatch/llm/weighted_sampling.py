"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by how often they occur. Each slot of a
fingerprint samples one word: every word draws gamma-distributed numbers from
its own hash, its weight shifts them, and the smallest value wins. Two texts
agree on a slot with the probability of their generalised Jaccard similarity,
the sum of the smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewatch.llm.common import plain_text

SLOTS = 32


def _unit(bits: Column) -> Column:
    """A number between 0 and 1 from the low 31 bits."""
    return (bits.bitwiseAND(F.lit(0x7FFFFFFF)) + F.lit(0.5)) / F.lit(2.0 ** 31)


def _sample(slot: int) -> Column:
    """A word's value in one slot, with the sampled (word, level) in the low 32 bits.

    With r and c from a Gamma(2, 1) distribution, b uniform and weight w, the
    level is t = floor(ln w / r + b) and the value ln c - r (t - b + 1). Values
    keep 23 binary digits after the point.
    """
    first, second = F.xxhash64(F.lit(3 * slot), "term"), F.xxhash64(F.lit(3 * slot + 1), "term")
    r = -F.log(_unit(first) * _unit(F.shiftrightunsigned(first, 32)))
    c = -F.log(_unit(second) * _unit(F.shiftrightunsigned(second, 32)))
    b = _unit(F.xxhash64(F.lit(3 * slot + 2), "term"))
    level = F.floor(F.col("log_weight") / r + b)
    value = F.log(c) - r * (level - b + 1)
    order = ((value + 128) * 2.0 ** 23).cast("bigint")
    return F.shiftleft(order, 32).bitwiseOR(F.xxhash64("term", level).bitwiseAND(F.lit(0xFFFFFFFF)))


def signatures(texts: DataFrame, keys: list[str], slots: int = SLOTS) -> DataFrame:
    """Fingerprint of every text: ``keys`` and ``signature``, one bigint per slot.

    ``texts`` has the keys and ``text``. Equal texts get equal signatures. A
    text without words counts as the one empty word.
    """
    words = texts.select(*keys, F.explode(F.split(F.trim("text"), r"[\x20\x09-\x0D]+")).alias("word"))
    terms = (words.groupBy(*keys, F.xxhash64("word").alias("term")).agg(F.count(F.lit(1)).alias("n"))
             .select(*keys, "term", F.log("n").alias("log_weight")))
    low = terms.groupBy(*keys).agg(*[F.min(_sample(k)).alias(f"s{k}") for k in range(slots)])
    return low.select(*keys, F.array(*[F.col(f"s{k}").bitwiseAND(F.lit(0xFFFFFFFF)) for k in range(slots)])
                      .alias("signature"))


def likeness(a: Column, b: Column) -> Column:
    """Share of slots in which two signatures agree."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.size(a)


def as_text(signature: Column) -> Column:
    """A signature as 8 hex digits per slot."""
    return F.array_join(F.transform(signature, lambda x: F.lower(F.lpad(F.hex(x), 8, "0"))), "")


def version_signatures(versions: DataFrame, keys: list[str], slots: int = SLOTS) -> DataFrame:
    """Fingerprints of two versions of every text: ``keys``, ``signature`` and ``edited_signature``.

    ``versions`` has ``text`` and ``edited``, and keys that are unique; other
    columns are dropped. Null texts count as empty.
    """
    both = versions.select(*keys, F.posexplode(F.array(plain_text(), plain_text("edited"))).alias("_form", "text"))
    signed = signatures(both, [*keys, "_form"], slots)
    return signed.groupBy(*keys).agg(*[
        F.first(F.when(F.col("_form") == k, F.col("signature")), ignorenulls=True).alias(name)
        for k, name in enumerate(("signature", "edited_signature"))])
