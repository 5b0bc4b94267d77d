"""Bank account and social security numbers among other words."""

from __future__ import annotations

import pytest

from lakeward.llm import personal_data

#: Published example account numbers and made-up social security numbers.
CASES = [
    ("IBAN BE68 5390 0754 7034 BIC GEBABEBB", ["BE68 5390 0754 7034"]),
    ("ES91 2100 0418 4502 0005 1332 BIC: CAIXESBB", ["ES91 2100 0418 4502 0005 1332"]),
    ("NO93 8601 1117 947 OSLO, DE89370400440532013000 EUR", ["NO93 8601 1117 947", "DE89370400440532013000"]),
    ("GB82 WEST 1234 5698 7654 32 and GB82 WEST 1234 5698 7654 33", ["GB82 WEST 1234 5698 7654 32"]),
    ("123-45-6789 (SSN)", ["123-45-6789"]),
    ("SSN: 123-45-6789", ["123-45-6789"]),
    ("part 123-45-6789 is sold out", []),
]


@pytest.fixture(scope="module")
def found(spark):
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(CASES)], "doc_id long, text string")
    return {r["doc_id"]: r["personal"] for r in personal_data.scan_personal_data(docs).collect()}


@pytest.mark.parametrize("case", range(len(CASES)))
def test_numbers_next_to_other_words(found, case):
    text, wanted = CASES[case]
    assert [text[s["start"]:s["end"]] for s in found[case] if s["kind"] in ("iban", "ssn")] == wanted
