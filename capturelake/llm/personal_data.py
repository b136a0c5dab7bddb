"""Find and mask personal data with patterns, checksums and context words, in built-in expressions only.

A pattern proposes spans, a check of the matched characters confirms them, and words close to
the span raise its score.  Kinds that a pattern and its check settle are always reported.  The
others need a score of at least ``LEAST_SCORE``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capturelake.llm.texts import column, free_name
from capturelake.sources.tables import read_table

LEAST_SCORE = 0.7
#: Characters before and after a span in which context words count.
CONTEXT = 40
#: Countries by the length of their account numbers (IBAN), so that a number ends where its country's do.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}
SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the digits, every second from the right doubled, add up to a multiple of ten."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int") * (2 - i % 2)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def passes_mod97(value: Column) -> Column:
    """Whether an account number with its first four characters moved to the end, letters as 10 to 35, leaves 1 modulo 97."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))

    def add(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substring(moved, i, F.lit(1)))
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)
    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), add) == 1


def iban_pattern() -> str:
    """A country code, two check digits and as many more characters as the country has, with or without spaces."""
    numbers = "|".join(rf"(?:{'|'.join(codes.split())})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, codes in IBAN_COUNTRIES.items())
    return rf"(?<![A-Za-z0-9])(?:{numbers})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``sign`` is a pattern without which a text can't hold the kind; ``score`` holds without context.
    Patterns may only start where an earlier start could not have matched, and never give back
    characters in vain, so a long run of word characters or digits costs no more than its length.
    """

    name: str
    pattern: str
    sign: str
    confirm: Callable[[Column], Column]
    score: float = 1.0
    context: str = ""


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", lambda v: F.lit(True)),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]",
         lambda v: v.rlike(r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$")),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9][0-9 -]{11}",
         lambda v: F.when(F.length(digits_of(v)).between(13, 19), passes_luhn(digits_of(v))).otherwise(False)),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", lambda v: F.length(digits_of(v)).between(9, 15)),
    Kind("iban", iban_pattern(), "[A-Z]{2}[0-9]{2}", passes_mod97, 0.9, "iban|account|konto|compte|cuenta"),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "[0-9]-[0-9]{2}-[0-9]",
         lambda v: ~v.rlike("^(000|666|9)|-00-|-0000$"), 0.4, "ssn|social security|tax id|national id"),
)
#: Kinds that are settled by pattern and check alone.
BASE = ("email", "ip", "card", "phone")


def spans_of(text: Column, kind: Kind) -> Column:
    """The confirmed spans of one kind from left to right; ends are exclusive, in characters.

    The text between matches and the matches themselves alternate, so adding up their lengths
    gives each position.
    """
    between, found = F.split(text, kind.pattern, -1), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    pairs = F.zip_with(found, between, lambda value, gap: F.struct(F.length(gap).alias("gap"), value.alias("value")))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["gap"]
        end = start + F.length(pair["value"])
        before = F.substring(text, F.greatest(start - CONTEXT, F.lit(0)) + 1, F.least(start, F.lit(CONTEXT)))
        around = F.lower(F.concat(before, F.lit("\n"), F.substring(text, end + 1, F.lit(CONTEXT))))
        score = F.when(around.rlike(kind.context), 1.0).otherwise(kind.score) if kind.context else F.lit(kind.score)
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), score.cast("double").alias("score"))
        good = pair["value"].isNotNull() & kind.confirm(pair["value"])
        good = good & (score >= LEAST_SCORE) if kind.context else good
        return F.struct(end.alias("at"), F.when(good, F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found"))
    listed = F.aggregate(F.slice(pairs, 1, F.size(found)), start, add, lambda s: s["found"])
    return F.when(text.rlike(kind.sign), listed).otherwise(F.array().cast(SPANS))


def with_personal_data(documents: DataFrame, name: str = "personal_data", text: str = "text") -> DataFrame:
    """Add the list of spans (kind, start, end, score), by kind and then by place; none for a null or empty text.

    A column called ``name`` is replaced.  Spans of different kinds may overlap.
    """
    content = F.coalesce(column(text).cast("string"), F.lit(""))
    return documents.withColumn(name, F.concat(*[spans_of(content, kind) for kind in KINDS]))


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    def add(state: Column, span: Column) -> Column:
        piece = F.concat(F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit("<"), span["kind"], F.lit(">"))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= state["at"], F.concat(state["pieces"], F.array(piece))).otherwise(state["pieces"]).alias("pieces"))

    by_place = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("pieces"))
    joined = F.aggregate(by_place, start, add, lambda s: F.concat(F.array_join(s["pieces"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, joined).otherwise(text)


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with personal data in ``text`` masked; all other columns and rows stay."""
    name = free_name(documents, "personal_data")
    found = with_personal_data(documents, name)
    return found.withColumn("text", masked(F.col("text"), F.col(name))).drop(name)


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much personal data of each kind every document holds, and where."""
    found = with_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"), "found").select("doc_id", "found")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind in BASE],
                        F.sha2(listed(F.filter("found", lambda s: s["kind"].isin(*BASE))), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))
