"""Tests for license detection. Notices follow the public license texts, with fictional holders."""

from stowline.llm import licenses, queries
from stowline.llm.license_catalog import KEYWORDS, RULES, SENTENCES, LicenseRule
from tests.llm.support import documents, make_numbered_text
from tests.support import collect_by_key, collect_tuples

ONE_LINE_NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "All-Rights-Reserved",
}

MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software, subject to the following conditions:"""
MIT_NOTICE = """The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice.
2. Redistributions in binary form must reproduce the above copyright notice.
"""
NO_ENDORSEMENT_CLAUSE = (
    "3. Neither the name of Nobody may be used to endorse or promote products of it.\n"
)
WARRANTY_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE AUTHORS "AS IS" WITHOUT ANY WARRANTY.'
)
GPL_HEADER = """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 2 of the License, or
 * (at your option) any later version."""

CASES = {
    f"{MIT_GRANT}\n\n{MIT_NOTICE}": ["MIT"],
    f"{MIT_GRANT} An aside. {MIT_NOTICE}": ["MIT"],
    f"{MIT_GRANT} One. Two. Three. {MIT_NOTICE}": [],
    f"{MIT_NOTICE} {MIT_GRANT}": [],
    BSD_TEXT + WARRANTY_DISCLAIMER: ["BSD-2-Clause"],
    f"© 2020 Nobody. All rights reserved.\n{BSD_TEXT}{NO_ENDORSEMENT_CLAUSE}{WARRANTY_DISCLAIMER}": [
        "BSD-3-Clause",
        "All-Rights-Reserved",
    ],
    GPL_HEADER: ["GPL-2.0"],
    GPL_HEADER.replace("GNU", "GNU Lesser").replace("version 2", "version 2.1"): [
        "LGPL-2.1"
    ],
    '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may': [
        "Apache-2.0"
    ],
    "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If": [
        "MPL-2.0"
    ],
    "// SPDX-License-Identifier: GPL-3.0-or-later\nint x": ["GPL-3.0"],
    "// SPDX-License-Identifier: MIT OR Apache-2.0\nint x": ["Apache-2.0", "MIT"],
    "/* SPDX-License-Identifier: ((GPL-2.0+ WITH Linux-syscall-note) OR MIT) AND ISC */": [
        "GPL-2.0",
        "MIT",
        "ISC",
    ],
    "ISC or MIT\nSPDX-License-Identifier: MPL-2.0\nISC or MIT": ["MPL-2.0"],
    "a heading\nRELEASED UNDER THE MIT LICENCE\nmore": ["MIT"],
    "Released under the MIT License. Licensed under CC BY-NC-SA 4.0.": [
        "CC-BY-NC",
        "MIT",
    ],
    "This is not released under the MIT License.": [],
    "She studied under a professor. MIT.": [],
    f"{make_numbered_text('w', 200_000)}. Text is available under CC BY 4.0.": [
        "CC-BY"
    ],
    "": [],
    None: [],
}


def test_query_detects_licenses_in_sample_data(spark, data_dir, texts):
    actual = collect_by_key(
        queries.document_licenses(spark, data_dir), "doc_id", "licenses"
    )
    assert actual.keys() == texts.keys() and any(actual.values())
    for doc_id, text in texts.items():
        normalized = " ".join((text or "").lower().split())
        expected = [
            name
            for line, name in ONE_LINE_NOTICES.items()
            if line.lower() in normalized
        ]
        assert actual[doc_id] == expected


def test_match_requires_complete_nearby_sentences_in_order(spark):
    result = licenses.detect_licenses(documents(spark, dict(enumerate(CASES))))
    assert collect_by_key(result, "doc_id", "licenses") == dict(
        enumerate(CASES.values())
    )


def test_handles_null_ids_duplicates_and_empty_input(spark):
    result = licenses.detect_licenses(
        documents(spark, [(None, GPL_HEADER)] * 2, clashing=True)
    )
    row = (None, "GPL-2.0", "copyleft", ["GPL-2.0"], ["gpl_grant", "version_2"])
    assert collect_tuples(result) == [row, row]
    assert licenses.detect_licenses(documents(spark)).isEmpty()


def test_catalog_without_keywords_scans_all_documents(spark):
    docs = documents(spark, {1: "Hello. For staff only.", 2: "Hello.", 3: None})
    rules = [LicenseRule("Staff", "reserved", ("staff",))]
    result = licenses.detect_licenses(
        docs, {"staff": "for staff only"}, rules, keywords=()
    )
    assert collect_by_key(result, "doc_id", "license") == {1: "Staff", 2: None, 3: None}


def test_keyword_prefilter_covers_every_rule():
    for rule in RULES:
        assert any(
            word in SENTENCES[name] for name in rule.sentences for word in KEYWORDS
        )
