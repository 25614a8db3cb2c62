"""Tests for licence detection on standard notice wording. Author names and surrounding text are fictional."""

import re

from pyspark.sql import functions as F

from chartcoder.llm.licence_rules import PERMISSIVE, LicenceRule, SentencePattern
from chartcoder.llm.licences import scan_licences
from tests.compare import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, make_text_df

BSD_HEADER = """/* Copyright (c) 2031 Jo Example. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = """ * 3. The name of the author may not be used to endorse or promote products
 *    derived from this software without specific prior written permission.
"""
MIT_PERMISSION = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.\n"
MIT_CONDITION = "The above copyright notice and this permission notice shall be included in all copies.\n"
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
GNU_NOTICE_TEMPLATE = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version."""

CASES = [
    (
        BSD_HEADER
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + BSD_ENDORSEMENT_CLAUSE
        + WARRANTY_DISCLAIMER,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (
        BSD_HEADER + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE + WARRANTY_DISCLAIMER,
        ["BSD-2-Clause"],
        "permissive",
    ),
    (
        BSD_HEADER + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE,
        ["LicenseRef-all-rights-reserved"],
        "proprietary",
    ),
    (MIT_PERMISSION + MIT_CONDITION + WARRANTY_DISCLAIMER, ["MIT"], "permissive"),
    (MIT_PERMISSION + WARRANTY_DISCLAIMER, ["MIT-0"], "permissive"),
    (MIT_PERMISSION + "This license ends on Tuesdays. " + MIT_CONDITION, [], "unknown"),
    (GNU_NOTICE_TEMPLATE.format("", 3), ["GPL-3.0-or-later"], "copyleft"),
    (GNU_NOTICE_TEMPLATE.format("Lesser ", 2.1), ["LGPL-2.1-or-later"], "copyleft"),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0"],
        "copyleft",
    ),
    ("Released under the GPL.", ["GPL"], "copyleft"),
    (
        "// SPDX-License-Identifier: AGPL-3.0-or-later\nint x;",
        ["AGPL-3.0-or-later"],
        "copyleft",
    ),
    (
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    (
        "no full stop\nLicensed under the Apache Licence, Version 2.0.\nmore",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "Dual licensed under MIT or GPLv2. Released under the MIT License.",
        ["MIT", "GPL-2.0"],
        "copyleft",
    ),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "restricted"),
    (
        "Text is available under the Creative Commons Attribution-ShareAlike 3.0 License.",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    ("word " * 100_000 + "LICENSED UNDER CC BY 4.0", ["CC-BY-4.0"], "permissive"),
    (
        "A story. All rights reserved.",
        ["LicenseRef-all-rights-reserved"],
        "proprietary",
    ),
    ("This file is not licensed under the MIT License.", [], "unknown"),
    ("We talked about the Apache License, version 2.0.", [], "unknown"),
    ("With permission we reserved a table near the commons.", [], "none"),
    ("Released under Apache 2.0.", ["Apache-2.0"], "permissive"),
    ("Distributed under MIT.", ["MIT"], "permissive"),
    ("Distributed under _Expat_.", ["MIT"], "permissive"),
    ("Published under ISC.", ["ISC"], "permissive"),
    ("Available under MPL 2.0.", ["MPL-2.0"], "copyleft"),
    ("Available under EPLv2.", ["EPL-2.0"], "copyleft"),
    (
        "All rights reserved. Released under BSD 3-Clause.",
        ["BSD-3-Clause"],
        "permissive",
    ),
    ("Shared under CC\nBY-SA 4.0.", ["CC-BY-SA-4.0"], "copyleft"),
    ("Shared under CC0.", ["CC0-1.0"], "permissive"),
    (
        BSD_HEADER
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + BSD_ENDORSEMENT_CLAUSE.split(" without")[0],
        ["BSD-3-Clause"],
        "permissive",
    ),
    ("This is not released under MIT.", [], "unknown"),
    ("The course is not provided by MIT. It is not covered by insurance.", [], "none"),
    ("Released under eplerenone, subject to simple limits.", [], "none"),
    *((text, [], "none") for text in EDGE_CASE_TEXTS),
]


def test_detects_licences_without_python_udfs(spark, capsys):
    docs_df = make_text_df(
        spark, {doc_id: case[0] for doc_id, case in enumerate(CASES)}
    )
    result_df = scan_licences(
        docs_df.withColumns({"id": F.lit(0), "sentences": F.lit(0)})
    )
    assert_rows_equal(
        result_df.drop("sentences"),
        [(doc_id, *case[1:]) for doc_id, case in enumerate(CASES)],
    )
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_reports_sentence_labels_for_each_row(spark):
    docs_df = spark.createDataFrame(
        [(None, CASES[5][0])] * 2, "doc_id long, text string"
    )
    assert_rows_equal(
        scan_licences(docs_df),
        [(None, [], "unknown", ["mit-permission", "unknown", "mit-condition"])] * 2,
    )
    assert scan_licences(make_text_df(spark, {})).isEmpty()


def test_legal_keyword_prefilter_does_not_change_results(spark, monkeypatch):
    licence_names = "MIT|Expat|ISC|new BSD|BSD 2 Clause|Apache|MPL|EPL|LGPL|CC BY|CC BY NC|CC0|Unlicense".split(
        "|"
    )
    notices = [
        f"{prefix} {name}{suffix}".replace(" ", separator)
        for prefix in ("Released under", "Not covered by", "About")
        for name in licence_names
        for suffix in ("", " 2.0", "2", "v2", "ish")
        for separator in " _-\n"
    ]
    docs_df = make_text_df(
        spark, dict(enumerate(notices + [case[0] for case in CASES]))
    )
    rows_with_prefilter = sorted(scan_licences(docs_df).collect())
    monkeypatch.setattr("chartcoder.llm.licences._is_legal", F.isnotnull)
    assert rows_with_prefilter == sorted(scan_licences(docs_df).collect())


def test_custom_patterns_match_without_legal_keywords(spark):
    patterns = [SentencePattern("beer", r"\bbuy me a beer\b")]
    rules = [LicenceRule("Beerware", PERMISSIVE, "beer")]
    result_df = scan_licences(
        make_text_df(spark, {1: "You can buy me a beer.", 2: None}),
        sentences=patterns,
        rules=rules,
    )
    assert_rows_equal(
        result_df, [(1, ["Beerware"], "permissive", ["beer"]), (2, [], "none", [])]
    )
