"""Secret scan: find credentials through a trigram inverted index.

Each rule's regular expression yields a Boolean query over the trigrams that any match
must contain. An inverted index (trigram, document) over just those trigrams is
intersected with the queries; a rule's expression runs only on the documents left.
Rules without a mandatory trigram (plain hexadecimal runs) run on every document.

Null texts count as empty. Repeated rows and rows without an id stay and are scanned.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm.native import match_spans, span_text
from lakeward.llm.trigrams import trigram_query
from lakeward.sources.tables import load


@dataclass(frozen=True)
class SecretRule:
    """``valid`` is a pattern that a match must fit as a whole to count (None: any match)."""

    kind: str
    pattern: str
    valid: str | None = None


ASSIGNED = r"""["']?\x20*[:=]\x20*["']?"""
KEY_NAME = r"(?:[A-Z0-9]+\x20)*PRIVATE\x20KEY(?:\x20BLOCK)?-----"
#: ASCII characters other than letters, digits and hyphens, without and with line breaks.
MARKS, GAPS = r"[\t\x20-,./:-@\[-`{-~]", r"[\t-\r\x20-,./:-@\[-`{-~]"
#: What is left of a key without an END line: its header fields, then long runs of base64,
#: padded ends, and lines that hold nothing but base64.
CUT_KEY = (rf"(?:(?:\\[nr]|\s)*+(?:Proc-Type|DEK-Info|Version|Comment|Hash|Charset|MessageID):[^\r\n\\]*+)*+"
           rf"(?:(?:\\[nr]|{GAPS})*+(?:[A-Za-z0-9+/]{{16,}}+=*+|[A-Za-z0-9+/]++=++)"
           rf"|(?:\\[nr]|{MARKS})*+(?:\r?\n)?(?:\\[nr]|{MARKS})*+[A-Za-z0-9+/]++(?=(?:\\[nr]|{MARKS})*+(?:[\r\n]|\Z)))*+")
RULES = [
    SecretRule("assign", rf"(?i:password|passwd|secret|token|api_?key){ASSIGNED}[A-Za-z0-9+/_.=-]+",
               rf"(?i:password|passwd|secret|token|api_?key){ASSIGNED}[A-Za-z0-9+/_.=-]{{12,}}"),
    SecretRule("access", r"AKIA[A-Z0-9]+", r".{18,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("gitlab", r"glpat-[A-Za-z0-9_-]{20,}"),
    SecretRule("slack", r"xox[abpr]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", r"sk_live_[A-Za-z0-9]{16,}"),
    SecretRule("npm", r"npm_[A-Za-z0-9]{36}"),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    SecretRule("private_key", rf"-----BEGIN\x20{KEY_NAME}(?:(?:[^-]++|-(?!----))*+-----END\x20{KEY_NAME}|{CUT_KEY})"),
]


def postings(docs: DataFrame, trigrams: list[str], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The inverted index: one row per trigram and document that holds it."""
    lowered = docs.select(F.col(doc_id).alias("doc"), F.lower(text).alias("_lower"))
    present = F.filter(F.lit(trigrams), lambda t: F.contains(F.col("_lower"), t))
    return lowered.select("doc", F.explode(present).alias("trigram"))


def candidates(docs: DataFrame, rules: list[SecretRule], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents (``doc``) with the kinds of rule whose trigram query they satisfy."""
    wanted = [(rule.kind, number, sorted(need)) for rule in rules
              for number, need in enumerate(trigram_query(rule.pattern))]
    trigrams = sorted({t for _, _, need in wanted for t in need})
    index = postings(docs, trigrams, doc_id, text)
    found = index.groupBy("doc").agg(F.collect_set("trigram").alias("held"))
    kinds = F.array_compact(F.array(*[
        F.when(F.size(F.array_intersect("held", F.lit(need))) == len(need), F.lit(kind)) for kind, _, need in wanted]))
    return found.select("doc", F.array_distinct(kinds).alias("kinds")).where(F.size("kinds") > 0)


def _rule_spans(text: Column, rule: SecretRule, rank: int) -> Column:
    spans = match_spans(text, rule.pattern)
    if rule.valid:
        spans = F.filter(spans, lambda s: F.regexp_like(s["found"], F.lit(f"^(?:{rule.valid})$")))
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"),
                                                 F.lit(rule.kind).alias("kind"), s["end"].alias("end")))


def scan_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 rules: list[SecretRule] | None = None) -> DataFrame:
    """Add ``secrets``: an array of (start, rank, kind, end) in order of start, then of rule."""
    rules = RULES if rules is None else rules
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")
    chosen = candidates(docs, rules, doc_id, text).toDF("_candidate", "_kinds")
    joined = docs.join(chosen, docs[doc_id].eqNullSafe(chosen["_candidate"]), "left")
    content = F.coalesce(F.col(text), F.lit(""))
    spans = []
    for rank, rule in enumerate(rules):
        own = _rule_spans(content, rule, rank)
        spans.append(F.when(F.array_contains("_kinds", rule.kind), own).otherwise(none)
                     if trigram_query(rule.pattern) else own)
    return joined.withColumn("secrets", F.array_sort(F.concat(*spans))).drop("_candidate", "_kinds")


def redact_spans(text: Column, spans: Column, mark: Callable[[Column], Column]) -> Column:
    """``text`` with each span replaced by ``mark(span)``. Of overlapping spans the first is
    marked and the rest of the others cut."""
    def step(acc: Column, s: Column) -> Column:
        seen = acc["at"] >= s["end"]
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"),
                        F.when(seen, acc["out"]).when(acc["at"] > s["start"], acc["out"]).otherwise(F.concat(
                            acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), mark(s))).alias("out"))

    return F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                       lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the three base kinds, and the places of all."""
    found = scan_secrets(load(spark, tables_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["rank"] < 3)
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(span_text(base), 256).alias("base_sha256"),
                        span_text(F.col("secrets")).alias("spans"))
