"""License notices, the plain BSD name and versions written as part of the name."""

from __future__ import annotations

import pytest

from lakeward.llm.license_notices import NOTICES
from lakeward.llm.license_scan import scan_licenses

CASES = [
    ("Permission is hereby granted, free of charge, to any person", ["mit"]),
    ("Redistribution and use in source and binary forms, with or without modification", ["bsd"]),
    ("This program is free software.", ["gpl"]),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
     "Public License as published by the Free Software Foundation, either version 3 of the License", ["agpl", "agpl-3.0"]),
    ("It is licensed under the BSD license.", ["bsd"]),
    ("It is licensed under the BSD 3-Clause license.", ["bsd-3-clause"]),
    ("The code is released under GPLv3.", ["gpl-3.0"]),
    ("Released under LGPL2.1, see below", ["lgpl-2.1"]),
    ("An Apache 2.0 license applies", ["apache-2.0"]),
    ("We walked under the bridge", []),
]


@pytest.fixture(scope="module")
def labels(spark):
    notices = [(notice, [label]) for label, some in NOTICES.items() for notice in some]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(CASES + notices)], "doc_id long, text string")
    found = {r["doc_id"]: r["labels"] for r in scan_licenses(docs.repartition(4)).select("doc_id", "labels").collect()}
    return [(text, wanted, found[i]) for i, (text, wanted) in enumerate(CASES + notices)]


def test_wordings(labels):
    assert [(text, sorted(got)) for text, _, got in labels[:len(CASES)]] == [(text, wanted) for text, wanted in CASES]


def test_every_notice_is_found(labels):
    assert [text for text, wanted, got in labels[len(CASES):] if wanted[0] not in got] == []
