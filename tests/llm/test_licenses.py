"""Tests for license detection on commonly worded notices. All works and copyright holders are fictional."""

import re

from forecourt.llm import queries
from forecourt.llm.licenses import scan_licenses
from tests.llm.support import to_sorted_tuples, documents
from tests.support import get_physical_plan, read_table_rows

BSD = """/* Copyright (c) 2020 Example Inc. All rights reserved.
 *
 * Redistribution and use in source and binary
 * forms, with or without modification, are permitted provided that the following conditions are met:
 *
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
NON_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of Example Inc. nor the names of its contributors may be used to endorse or
 *    promote products derived from this software without specific prior written permission.
"""
MIT_GRANT = "# Permission is hereby granted, free of charge, to any person\r\n# obtaining a copy of this software.\r\n"
MIT_NOTICE = "# The above copyright notice and this permission notice shall be included in all copies.\r\n"
ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General
Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any
later version."""

NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "All-Rights-Reserved",
}
CASES = NOTICES | {
    BSD: "BSD-2-Clause",
    BSD + NON_ENDORSEMENT_CLAUSE + WARRANTY_DISCLAIMER: "BSD-3-Clause",
    MIT_GRANT + "#\r\n" + MIT_NOTICE + WARRANTY_DISCLAIMER: "MIT",
    MIT_GRANT + WARRANTY_DISCLAIMER: "MIT-0",
    MIT_NOTICE + MIT_GRANT: "Unknown",
    MIT_GRANT + "It shall be used for good only. " + MIT_NOTICE: "Unknown",
    f"{ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.": "ISC",
    f"{ISC_GRANT} is hereby granted.\n\n{WARRANTY_DISCLAIMER}": "0BSD",
    GNU.format("", "2"): "GPL-2.0-or-later",
    GNU.format("Lesser ", "2.1"): "LGPL-2.1-or-later",
    GNU.format("Affero ", "3"): "AGPL-3.0-or-later",
    "Distributed under the GPLv2": "GPL-2.0-only",
    "Distributed under the GNU GPL.": "GPL",
    "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If not, ask.": "MPL-2.0",
    "int x;\n// SPDX-License-Identifier: MIT\nint y;": "MIT",
    "// SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0-or-later",
    "// SPDX-License-Identifier: MIT OR Apache-2.0": "Apache-2.0 MIT",
    "Name: tool\nLicence: BSD-3-Clause\nVersion: 2": "BSD-3-Clause",
    "Shared under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Licence!": "CC-BY-NC-SA-3.0",
    "Text under CC BY-SA 4.0, code under the ISC license. All rights reserved.": "ISC CC-BY-SA-4.0",
    "This is free and unencumbered software released into the public domain.": "Unlicense",
    "The author has dedicated this work to the public domain.": "Public-Domain",
    "Released under the Frobnitz Community License.": "Unknown",
    "This file is not licensed under the MIT License.": "",
    "Licensed under the MIT License, and not endorsed by anyone.": "MIT",
    "We met under the MIT dome and argued about the Apache License 2.0.": "",
    "Er kam mit dem Zug.": "",
}


def test_detects_licenses_in_common_notices(spark):
    actual = (
        scan_licenses(documents(spark, list(enumerate(CASES))))
        .orderBy("doc_id")
        .collect()
    )
    assert {text: " ".join(row.licenses) for text, row in zip(CASES, actual)} == CASES


def test_handles_edge_case_documents(spark):
    long_text = (
        "Some words about rights. " * 40_000
        + "Released under the MIT License. Art under CC BY-ND 2.0"
    )
    rows = [
        (1, None),
        (2, ""),
        (None, BSD),
        (None, BSD),
        (3, long_text),
        (3, "under " * 50_000),
    ]
    bsd_row = (
        None,
        ["BSD-2-Clause"],
        "permissive",
        ["reservation", "bsd_grant", "bsd_source", "bsd_binary"],
    )
    multi_license_row = (
        3,
        ["MIT", "CC-BY-ND-2.0"],
        "restricted",
        ["mit_name", "cc_by_nd_2_0_name"],
    )
    expected = [
        bsd_row,
        bsd_row,
        multi_license_row,
        *[(doc_id, [], "none", []) for doc_id in (1, 2, 3)],
    ]
    assert to_sorted_tuples(scan_licenses(documents(spark, rows))) == to_sorted_tuples(
        expected
    )
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_scans_sample_data_without_python_udfs_or_shuffle(spark, larger_sample_dir):
    result_df = queries.document_licenses(spark, larger_sample_dir)
    expected = [
        (
            row["doc_id"],
            ",".join(
                name
                for notice, name in NOTICES.items()
                if notice.lower() in row["text"].lower()
            ),
        )
        for row in read_table_rows(larger_sample_dir, "documents")
    ]
    assert to_sorted_tuples(result_df.select("doc_id", "licenses")) == to_sorted_tuples(
        expected
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
