"""Personal data: regular expressions propose spans, checksums confirm them, and the
words just before and after a span adjust its score.

E-mail addresses, IP addresses, payment cards (Luhn) and international phone numbers are
always reported once their own checks hold. Bank account numbers (IBAN, mod 97) and social
security numbers are reported if their score reaches a threshold; a social security
number has no checksum, so only context can lift it there.

The expressions start only where a run of their first characters starts or where the
last match ended, which finds the same matches in time linear in the length of a run.
Null texts count as empty.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm.native import match_spans, span_text
from lakeward.sources.tables import load

#: Characters on each side of a span that are searched for context words.
CONTEXT_CHARS = 40
#: Length of a bank account number by country. It tells where a number written in groups
#: ends, even if another upper-case word follows.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def iban_pattern() -> str:
    """A country code, two check digits and as many characters as the country's numbers have,
    in groups of four that a blank may part."""
    kinds = []
    for length, countries in IBAN_LENGTHS.items():
        groups, rest = divmod(length - 4, 4)
        last = rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""
        kinds.append(rf"(?:{'|'.join(countries.split())})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}{last}")
    return rf"(?<![A-Za-z0-9])(?:{'|'.join(kinds)})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class PersonalKind:
    """``gate`` is a cheap test that every text with a match passes; ``base`` is the score of
    a confirmed span and ``context`` the words near it that add 0.4."""

    kind: str
    gate: str
    pattern: str
    context: str
    base: float
    least: float = 0.0


KINDS = [
    PersonalKind("email", r"@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
                 r"mail|contact|write", 0.6),
    PersonalKind("ip", r"[0-9]\.[0-9]", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"\bip\b|address|host|server", 0.4),
    PersonalKind("card", r"[0-9][\x20-]?[0-9]", r"(?:\G|(?<![0-9]))[0-9](?:[\x20-]?[0-9])++", r"card|visa|credit|pay", 0.6),
    PersonalKind("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", r"phone|call|tel|mobile|fax", 0.5),
    PersonalKind("iban", r"[A-Z]{2}[0-9]{2}", iban_pattern(),
                 r"iban|account|bank|transfer", 0.6, 0.5),
    PersonalKind("ssn", r"[0-9]-[0-9]{2}-[0-9]", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", r"ssn|social security", 0.2, 0.5),
]


def iban_valid(number: Column) -> Column:
    """The country code and check digits moved to the end, letters as 10 to 35: 1 modulo 97."""
    compact = F.replace(number, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(compact, 5, F.length(compact)), F.substring(compact, 1, 4))
    value = lambda c: F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), c) - 1
    rest = F.aggregate(F.split(moved, ""), F.lit(0), lambda acc, c: F.when(c == "", acc).otherwise(
        (acc * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97))
    return (F.length(compact) >= 15) & (rest == 1)


def _confirmed(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return F.regexp_like(found, F.lit(r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"))
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return iban_valid(found) if kind == "iban" else F.lit(True)


def _kind_spans(text: Column, rank: int, kind: PersonalKind) -> Column:
    confirmed = F.filter(match_spans(text, kind.pattern), lambda s: _confirmed(kind.kind, s["found"]))

    def scored(s: Column) -> Column:
        first = F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0))
        before = F.substring(text, first + 1, s["start"] - first)
        after = F.substring(text, s["end"] + 1, F.lit(CONTEXT_CHARS))
        near = F.lower(F.concat(before, F.lit("\n"), after))
        bonus = F.when(F.regexp_like(near, F.lit(kind.context)), 0.4).otherwise(0.0)
        return F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind.kind).alias("kind"),
                        s["end"].alias("end"), (F.lit(kind.base) + bonus).alias("score"))

    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int,score:double>>")
    return F.when(F.regexp_like(text, F.lit(kind.gate)),
                  F.filter(F.transform(confirmed, scored), lambda s: s["score"] >= kind.least)).otherwise(none)


def scan_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``personal``: an array of (start, rank, kind, end, score) in order of start, then kind."""
    content = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumn("personal", F.array_sort(F.concat(
        *[_kind_spans(content, rank, kind) for rank, kind in enumerate(KINDS)])))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts of the four base kinds, places of all, and the
    highest score."""
    found = scan_personal_data(load(spark, tables_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("personal", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("personal", lambda s: s["rank"] < 4)
    return found.select("doc_id", *[count(k.kind) for k in KINDS[:4]], F.sha2(span_text(base), 256).alias("base_sha256"),
                        span_text(F.col("personal")).alias("spans"),
                        F.array_max(F.transform("personal", lambda s: s["score"])).alias("top_score"))
