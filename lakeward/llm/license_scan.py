"""License scan: ordered signature rules over the words of a text.

Every rule is a regular expression over lower-case words parted by single blanks, with a
keyword that a text must hold before the expression is tried. Where detections overlap,
one that lies inside another of the same or a higher priority is dropped, so that "licensed
under the apache license version 2 0" counts once, as its most exact reading.

Null and empty texts have no words and no detections. Repeated rows stay repeated.
"""

from __future__ import annotations

import json
import re
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm.license_notices import NOTICES
from lakeward.llm.native import count_blanks, match_spans, words_of
from lakeward.sources.tables import load

#: Phrases that always count as a license mention, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: License families: identifier, the names that people write, and the versions in use.
FAMILIES = [
    ("gpl", r"gnu gpl|gpl|gnu general public", ["1.0", "2.0", "3.0"]),
    ("lgpl", r"gnu lgpl|lgpl|gnu lesser general public|gnu library general public", ["2.0", "2.1", "3.0"]),
    ("agpl", r"gnu agpl|agpl|gnu affero general public", ["1.0", "3.0"]),
    ("gfdl", r"gnu fdl|gfdl|gnu free documentation", ["1.1", "1.2", "1.3"]),
    ("apache", r"apache(?: software)?", ["1.0", "1.1", "2.0"]),
    ("mpl", r"mpl|mozilla public", ["1.0", "1.1", "2.0"]),
    ("epl", r"epl|eclipse public", ["1.0", "2.0"]),
    ("cddl", r"cddl|common development and distribution", ["1.0", "1.1"]),
    ("eupl", r"eupl|european union public", ["1.1", "1.2"]),
    ("osl", r"osl|open software", ["2.1", "3.0"]),
    ("afl", r"afl|academic free", ["2.1", "3.0"]),
    ("artistic", r"artistic", ["1.0", "2.0"]),
    ("bsl", r"bsl|boost software", ["1.0"]),
    ("lppl", r"lppl|latex project public", ["1.2", "1.3"]),
    ("ofl", r"ofl|sil open font", ["1.0", "1.1"]),
    ("odbl", r"odbl|open database", ["1.0"]),
    ("cc-by", r"cc by|creative commons attribution", ["2.0", "3.0", "4.0"]),
    ("cc-by-sa", r"cc by sa|creative commons attribution share ?alike", ["2.0", "3.0", "4.0"]),
    ("cc-by-nc", r"cc by nc|creative commons attribution non ?commercial", ["2.0", "3.0", "4.0"]),
    ("cc-by-nd", r"cc by nd|creative commons attribution no ?derivatives", ["2.0", "3.0", "4.0"]),
    ("cc-by-nc-sa", r"cc by nc sa|creative commons attribution non ?commercial share ?alike", ["3.0", "4.0"]),
    ("cc-by-nc-nd", r"cc by nc nd|creative commons attribution non ?commercial no ?derivatives", ["3.0", "4.0"]),
    ("cc0", r"cc0|creative commons zero", ["1.0"]),
    ("mit", r"mit|expat", []),
    ("isc", r"isc", []),
    ("bsd", r"bsd(?: style)?|berkeley software distribution", []),
    ("bsd-2-clause", r"2 clause bsd|simplified bsd|freebsd|bsd 2 clause", []),
    ("bsd-3-clause", r"3 clause bsd|new bsd|revised bsd|modified bsd|bsd 3 clause", []),
    ("bsd-4-clause", r"4 clause bsd|original bsd|bsd 4 clause", []),
    ("zlib", r"zlib(?: libpng)?", []),
    ("unlicense", r"unlicense", []),
    ("wtfpl", r"wtfpl", []),
    ("postgresql", r"postgresql", []),
    ("python", r"psf|python software foundation", []),
    ("ncsa", r"ncsa|university of illinois", []),
    ("w3c", r"w3c(?: software notice and)?", []),
    ("openssl", r"openssl", []),
    ("php", r"php", []),
    ("ruby", r"ruby", []),
]


@dataclass(frozen=True)
class Rule:
    """``gates`` are whole words of which every match holds at least one."""

    label: str
    keyword: str
    pattern: str
    priority: int
    confidence: float
    gates: tuple[str, ...]


def signature_rules() -> list[Rule]:
    """The sentences of the standard notices, and three wordings per name and version: a
    machine-readable identifier line, a grant ("licensed under ...") and the bare name, from
    the most to the least certain. The keyword is the fixed text that the name begins with."""
    rules = [Rule(label, f" {notice} ", rf"(?<= ){notice}(?= )", 2, 0.9, (max(notice.split(), key=len),))
             for label, notices in NOTICES.items() for notice in notices]
    for label, names, versions in FAMILIES:
        ident = label.replace("-", " ")
        for version in [*versions, ""]:
            tag = f"{label}-{version}" if version else label
            digits = version.replace(".", " ").removesuffix(" 0")
            number = rf"(?: version | ?v ?| ?){digits}(?: 0)?" if version else ""
            short = rf" ?v?{digits}(?: 0)?" if version else ""
            rules.append(Rule(tag, f"identifier {ident}", rf"(?<= )spdx license identifier {ident}{short}"
                              rf"(?: only| or later)?(?= )", 3, 1.0, ("license",)))
            for name in names.split("|"):
                keyword = f" {re.split(r'.[?]|[(]', name)[0]}"
                rules += [
                    Rule(tag, keyword, r"(?<= )(?:licensed|released|distributed|available|published) under (?:the )?"
                         rf"(?:terms of (?:the )?)?{name}(?: licen[sc]e)?{number}(?: licen[sc]e)?(?= )", 2, 0.9, ("under",)),
                    Rule(tag, keyword, rf"(?<= ){name}(?: licen[sc]e{number}|{number} licen[sc]e)(?= )", 1, 0.6,
                         ("license", "licence")),
                ]
    return rules


def gate_words(rules: list[Rule]) -> list[str]:
    """A text without any of these words matches neither a rule nor a phrase."""
    return sorted({word for rule in rules for word in rule.gates} | {max(phrase.split(), key=len) for phrase in PHRASES})


def _rule_column(rules: list[Rule]) -> Column:
    """The rules as one constant that the optimizer evaluates once, not once a row."""
    return F.from_json(F.lit(json.dumps([asdict(r) for r in rules])),
                       "array<struct<label:string,keyword:string,pattern:string,priority:int,confidence:double>>")


def _phrase_places(words: Column, phrase: str, label: str) -> Column:
    return F.transform(match_spans(words, f"(?<= ){phrase}(?= )", count_blanks), lambda s: F.struct(
        F.lit(label).alias("label"), (s["start"] - 1).cast("long").alias("word")))


def _detections(words: Column, rules: Column) -> Column:
    """(start, minus end, minus priority, label, confidence) of every rule match, in word
    positions and in the order in which containment is judged."""
    tried = F.filter(rules, lambda r: F.contains(words, r["keyword"]))
    return F.array_sort(F.flatten(F.transform(tried, lambda r: F.transform(
        match_spans(words, r["pattern"], count_blanks),
        lambda s: F.struct((s["start"] - 1).alias("start"), (-s["end"]).alias("neg_end"),
                           (-r["priority"]).alias("neg_priority"), r["label"].alias("label"),
                           r["confidence"].alias("confidence"))))))


def _uncontained(detections: Column) -> Column:
    """Labels and best confidence of the detections that no other one suppresses.

    In order of start (wider and more certain first), a detection is inside an earlier one
    exactly if the furthest end so far at its priority or above reaches its own end. One
    pass with the furthest end per priority therefore suffices.
    """
    start = F.struct(*[F.lit(-1).alias(f"reach{p}") for p in (1, 2, 3)],
                     F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("best"))

    def step(acc: Column, d: Column) -> Column:
        end, priority = -d["neg_end"], -d["neg_priority"]
        reach = F.when(priority == 1, acc["reach1"]).when(priority == 2, acc["reach2"]).otherwise(acc["reach3"])
        kept = end > reach
        return F.struct(
            *[F.when(kept & (priority >= p), F.greatest(acc[f"reach{p}"], end)).otherwise(acc[f"reach{p}"])
              .alias(f"reach{p}") for p in (1, 2, 3)],
            F.when(kept, F.array_union(acc["labels"], F.array(d["label"]))).otherwise(acc["labels"]).alias("labels"),
            F.when(kept, F.greatest(acc["best"], d["confidence"])).otherwise(acc["best"]).alias("best"))

    return F.aggregate(detections, start, step)


def scan_licenses(docs: DataFrame, text: str = "text", rules: list[Rule] | None = None) -> DataFrame:
    """Add ``n_words``, ``phrases`` (label and word position of each fixed phrase), ``labels``
    (of the signature rules) and ``confidence`` (0 to 1) to ``docs``."""
    rules = signature_rules() if rules is None else rules
    out = docs.withColumn("_words", words_of(F.col(text)))
    spaced = F.concat(F.lit(" "), F.array_join("_words", " "), F.lit(" "))
    gated = F.arrays_overlap("_words", F.lit(gate_words(rules)))
    out = (out.withColumn("n_words", F.size("_words").cast("long"))
           .withColumn("_tried", F.when(gated, spaced).otherwise(F.lit(""))))
    phrases = F.flatten(F.array(*[_phrase_places(F.col("_tried"), phrase, label) for phrase, label in PHRASES.items()]))
    return (out.withColumn("phrases", phrases)
            .withColumn("_kept", F.when(F.col("_tried") != "", _uncontained(_detections(F.col("_tried"), _rule_column(rules)))))
            .withColumn("labels", F.coalesce(F.col("_kept.labels"), F.array().cast("array<string>")))
            .withColumn("confidence", F.greatest(F.coalesce(F.col("_kept.best"), F.lit(0.0)),
                                                 F.when(F.size("phrases") > 0, 0.5).otherwise(0.0)))
            .drop("_words", "_tried", "_kept"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License mentions of every document: how many, where they begin and end, and which."""
    found = scan_licenses(load(spark, tables_dir, "documents").select("doc_id", "text"))
    places = F.transform("phrases", lambda p: p["word"])
    base = F.transform("phrases", lambda p: p["label"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select("doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
                        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
                        joined(base).alias("base_labels"), joined(F.concat(base, F.col("labels"))).alias("labels"),
                        F.col("confidence").cast("double").alias("score"))
