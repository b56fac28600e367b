from __future__ import annotations

import pytest

from shelfcast.llm.license_rules import ALL_RIGHTS, RULES, SENTENCE_PATTERNS
from shelfcast.llm.license_scan import detect_licenses, scan_licenses
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    assert_extra_columns_preserved,
    make_docs_df,
)

# The copyright holder in these test notices is fictitious.
BSD_LICENSE_LINES = [
    "/* Copyright (c) 2020 Example Works. All rights reserved.\n",
    " * Redistribution and use in source and binary forms, with or without\n"
    " * modification, are permitted provided that the following conditions are met:\n",
    " * 1. Redistributions of source code must retain the above copyright\n *    notice and this list.\n",
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n",
    " * 3. Neither the name of Example Works nor those of its contributors may be used\n"
    " *    to endorse or promote products derived from this software without permission.\n",
]
GPL = (
    "# You can redistribute it and/or modify it under the terms of the GNU {}General\n"
    "# Public License as published by the Free Software Foundation; either version {}\n"
    "# of the License, or (at your option) any later version."
)
MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software, to deal in it.\n\n"
    "The above copyright notice and this permission notice shall be included in all\ncopies of the Software."
)


@pytest.mark.parametrize(
    ("text", "terms", "licenses"),
    [
        ("Released under the MIT Licence.", "permissive", ["MIT"]),
        (MIT, "permissive", ["MIT"]),
        (
            "a heading\nLICENSED UNDER THE APACHE LICENSE, VERSION 2.0.",
            "permissive",
            ["Apache-2.0"],
        ),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            "copyleft",
            ["GPL-3.0-only"],
        ),
        (GPL.format("", 2), "copyleft", ["GPL-2.0-or-later"]),
        (GPL.format("Lesser ", 2.1), "copyleft", ["LGPL-2.1-or-later"]),
        (
            "It is subject to the terms of the Mozilla Public License, v. 2.0.",
            "copyleft",
            ["MPL-2.0"],
        ),
        ("Licensed under CC BY-NC 4.0.", "restricted", ["CC-BY-NC-4.0"]),
        (
            "Shared under a Creative Commons Attribution-ShareAlike 3.0 License.",
            "copyleft",
            ["CC-BY-SA-3.0"],
        ),
        (
            "// SPDX-License-Identifier: MIT OR GPL-3.0-or-later\nint x;",
            "copyleft",
            ["GPL-3.0-or-later", "MIT"],
        ),
        (
            "name: demo\nLicense: BSD-3-Clause\nversion: 1",
            "permissive",
            ["BSD-3-Clause"],
        ),
        ("".join(BSD_LICENSE_LINES), "permissive", ["BSD-3-Clause"]),
        ("".join(BSD_LICENSE_LINES[:4]), "permissive", ["BSD-2-Clause"]),
        ("".join(BSD_LICENSE_LINES[index] for index in (1, 3, 2)), "unknown", []),
        (BSD_LICENSE_LINES[0], "restricted", ["all-rights-reserved"]),
        ("This is not licensed under the MIT License.", "unknown", []),
        ("Licensed under the Example Works Private License.", "unknown", []),
        (
            "She studied under the MIT professor, and renewed a driving license.",
            "none",
            [],
        ),
        ("It needs Python 3.9 or later.", "none", []),
    ],
)
def test_detects_licenses_from_ordered_sentence_patterns(text, terms, licenses):
    assert detect_licenses(text)[:2] == (terms, licenses)


def test_rules_use_all_patterns_and_do_not_shadow_later_rules():
    assert {name for rule in [*RULES, ALL_RIGHTS] for name in rule.sentences} == set(
        SENTENCE_PATTERNS
    )
    for index, rule in enumerate(RULES):
        assert all(
            later_rule.sentences[: len(rule.sentences)] != rule.sentences
            for later_rule in RULES[index + 1 :]
        )


def test_detects_notice_and_span_at_end_of_long_text(spark):
    notice = "Released under the MIT License."
    text = f"😀 {LONG_TEXT}.\n{notice}"
    result = scan_licenses(make_docs_df(spark, [(1, text), *EDGE_CASE_DOCS]))
    assert_extra_columns_preserved(result, "licensing")
    first, *others = (row.licensing for row in result.collect())
    assert first == (
        "permissive",
        ["MIT"],
        ["mit_notice"],
        [("MIT", len(text) - len(notice), len(text))],
    )
    assert others == [("none", [], [], [])] * len(EDGE_CASE_DOCS)
