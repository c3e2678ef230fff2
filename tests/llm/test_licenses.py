"""Test that license detection ignores formatting but requires the complete wording."""

import hashlib
import re
import textwrap

import pytest

from riskframe.llm import licenses
from riskframe.llm.license_texts import license_wordings
from riskframe.llm.licenses import scan_licenses
from tests.llm.corpus import table, with_edge_case_rows

LICENSE_TEXTS = {name: text for name, _, text in reversed(list(license_wordings()))}
MIT = LICENSE_TEXTS["MIT"]
BSD = LICENSE_TEXTS["BSD-3-Clause"]

# Each case is (text, full-text license match, all detected licenses, strictest terms). Copyright holders are fictional.
CASES = [
    (
        f"MIT License\r\n\r\nCopyright (c) 2020 Jo Doe\r\n{MIT}",
        "MIT",
        ["MIT"],
        "permissive",
    ),
    (
        textwrap.indent(f"© Jo Doe\n{textwrap.fill(MIT, 31)}".upper(), " * "),
        "MIT",
        ["MIT"],
        "permissive",
    ),
    (
        MIT.replace("sublicense", "sub-licence")
        .replace("HOLDERS", "owners")
        .replace(" and ", " & "),
        "MIT",
        ["MIT"],
        "permissive",
    ),
    (
        f"Copyright 1999 Acme.\nAll rights reserved.\n{re.sub(r'[123][.]', '*', BSD)}",
        "BSD-3-Clause",
        ["BSD-3-Clause"],
        "permissive",
    ),
    (MIT.replace("free of charge", "for a fee"), None, [], None),
    (
        "Prose.\nreleased under the MIT licence\nMore.\nLicensed under CC BY-NC 4.0.",
        None,
        ["CC-BY-NC-4.0", "MIT"],
        "non-commercial",
    ),
    (f"Prose.\n\n{LICENSE_TEXTS['MPL-2.0']}\ncode()", None, ["MPL-2.0"], "copyleft"),
    ("// SPDX-License-Identifier: GPL-3.0\nint x;", None, ["GPL-3.0"], "copyleft"),
    (
        "Prose.\nThis work is licensed under the GNU General Public License, version 2.",
        None,
        ["GPL-2.0"],
        "copyleft",
    ),
    (
        "Prose.\nCopyright 2020 Acme. All Rights Reserved.",
        None,
        ["LicenseRef-All-Rights-Reserved"],
        "proprietary",
    ),
    ("This is not released under the MIT License.", None, [], None),
]


def test_matches_wording_ignoring_formatting_copyright_lines_and_spelling_variants(
    spark,
):
    rows = with_edge_case_rows([text for text, *_ in CASES])
    scanned_df = scan_licenses(table(spark, rows))
    actual = scanned_df.collect()
    assert len(actual) == len(rows) - 1
    expected = {doc_id: (None, [], None) for doc_id, _ in rows} | {
        doc_id: case[1:] for doc_id, case in enumerate(CASES)
    }
    assert {row.doc_id: row[2:] for row in actual} == expected
    assert not re.search(
        "Python|Arrow|Pandas",
        scanned_df._jdf.queryExecution().executedPlan().toString(),
    )


@pytest.mark.parametrize("max_broadcast_bytes", [1000, 0])
def test_custom_catalogue_with_and_without_broadcast(
    spark, monkeypatch, session_settings, max_broadcast_bytes
):
    monkeypatch.setattr(licenses, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    entries = [
        ("B", "house", "Ask us first."),
        ("A", None, "ask us\nfirst"),
        ("C", "copyleft", None),
        ("D", None, "!"),
    ]
    catalogue_df = table(spark, entries, "license string, terms string, text string")
    actual = sorted(
        scan_licenses(
            table(spark, [(1, "ASK us, first"), (2, None)]), catalogue_df
        ).collect()
    )
    digests = [hashlib.sha256(text).hexdigest() for text in (b"askusfirst", b"")]
    assert actual == [
        (1, digests[0], "A", ["A", "B"], "house"),
        (2, digests[1], None, [], None),
    ]


def test_empty_table(spark):
    assert scan_licenses(table(spark, [])).collect() == []
