"""Finding personal data: patterns propose spans, checksums confirm them, context scores them.

Kinds: email, ip, card (Luhn), phone, iban (mod 97) and local_phone, a number
without a country code that only a nearby word such as "tel" makes a phone.
All of it is SQL functions; a text is searched once per kind.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.llm.common import plain_text, read_table

CONTEXT_CHARS = 40
MIN_SCORE = 0.5
CONTEXT_BONUS = 0.3


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: pattern, score of a confirmed span, words that raise it.

    ``base`` kinds are reported whatever their score. ``hint`` is a cheap test
    that a text can hold the kind at all.
    """
    name: str
    pattern: str
    score: float
    words: str
    hint: str
    base: bool = True


# A match starts where a run of its characters starts, or where the match
# before it ended (\G); possessive quantifiers keep long runs linear.
KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         0.9, r"mail|contact|write", "@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, r"\bip\b|address|host|server", "."),
    Kind("card", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])",
         0.8, r"card|visa|credit|karte|tarjeta|carte", ""),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.7, r"phone|tel|call|mobil|fax", "+"),
    Kind("iban", r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}+(?:\x20?[A-Z0-9]{1,3})?+\b",
         0.9, r"iban|account|bank|konto|cuenta|compte", "", False),
    Kind("local_phone", r"(?<![0-9+(.-])(?<![0-9]\x20)(?:\([0-9]{2,5}\)|0[0-9]{1,4})[\x20/.-]?[0-9]{3,4}(?:[\x20.-]?[0-9]{2,4}){1,2}+(?![0-9])",
         0.3, r"phone|tel|call|mobil|fax", "", False),
)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether the last digit fits the others: every second one from the right counts double."""
    figures = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int")))
    return F.aggregate(figures, F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0))) % 10 == 0


def mod_97(iban: Column) -> Column:
    """Whether an account number leaves 1 modulo 97, letters counting from A = 10."""
    plain = F.regexp_replace(iban, " ", "")
    turned = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))
    value = lambda c: F.when(c.rlike("[0-9]"), c.cast("int")).otherwise(F.ascii(c) - 55)
    left = F.aggregate(F.filter(F.split(turned, ""), lambda c: c != ""), F.lit(0), lambda a, c: (
        F.when(value(c) > 9, a * 100).otherwise(a * 10) + value(c)) % 97)
    return left == 1


def _confirmed(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.rlike(r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    if kind == "local_phone":
        return F.length(_digits(value)).between(9, 12)
    if kind == "iban":
        return mod_97(value)
    return F.lit(True)


def spans_of(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind: array of kind, start, end (code points, end exclusive), score.

    The text between matches gives their places: each match starts after all
    earlier text and matches.
    """
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    between = F.split(text, kind.pattern, -1)
    placed = F.aggregate(
        F.arrays_zip(found.alias("value"), F.slice(between, 1, F.size(found)).alias("before")),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("spans")),
        lambda acc, m: F.struct(
            (acc["at"] + F.char_length(m["before"]) + F.char_length(m["value"])).alias("at"),
            F.concat(acc["spans"], F.array(F.struct(
                (acc["at"] + F.char_length(m["before"])).alias("start"),
                (acc["at"] + F.char_length(m["before"]) + F.char_length(m["value"])).alias("end"),
                m["value"].alias("value")))).alias("spans")),
        lambda acc: acc["spans"])

    def scored(span: Column) -> Column:
        start = F.greatest(F.lit(0), span["start"] - CONTEXT_CHARS)
        nearby = F.concat(F.substr(text, start + 1, span["start"] - start), F.lit(" "),
                          F.substr(text, span["end"] + 1, F.lit(CONTEXT_CHARS)))
        score = F.lit(kind.score) + F.when(F.lower(nearby).rlike(kind.words), CONTEXT_BONUS).otherwise(0.0)
        return F.struct(F.lit(kind.name).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
                        F.least(score, F.lit(1.0)).alias("score"))
    sure = F.transform(F.filter(placed, lambda s: _confirmed(kind.name, s["value"])), scored)
    if not kind.base:
        sure = F.filter(sure, lambda s: s["score"] >= MIN_SCORE)
    none = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
    possible = F.contains(text, F.lit(kind.hint)) if kind.hint else F.lit(True)
    return F.when(possible & text.rlike(kind.pattern), sure).otherwise(none)


def find_personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """doc_id and one array column of spans per kind, in text order.

    Takes ``doc_id`` and ``text``; other columns are ignored. A null or empty
    text has no spans, repeated rows give equal rows.
    """
    return docs.select("doc_id", *[spans_of(plain_text(), k).alias(k.name) for k in kinds])


def listed(*spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(F.concat(*spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and places."""
    base = [k.name for k in KINDS if k.base]
    return find_personal_data(read_table(spark, tables_dir, "documents")).select(
        "doc_id", *[F.size(k).cast("bigint").alias(f"n_{k}") for k in base],
        F.sha2(listed(*[F.col(k) for k in base]).cast("binary"), 256).alias("base_sha256"),
        listed(*[F.col(k.name) for k in KINDS]).alias("spans"))
