import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    assert_matches_reference_sql,
    assert_no_python_udfs,
    documents,
    make_edge_case_rows,
)
from tests.support import assert_same_rows, get_physical_plan
from tierwright.llm.license_rules import RULES, LicenseRule
from tierwright.llm.license_scan import scan_licenses
from tierwright.llm.queries import document_licenses

LICENSE_CASES = {
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2-or-later"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "under the GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License,"
    " or (at your option) any later version": ["agpl-3-or-later"],
    "Dual: GPLv3 and MPL 2.0": ["gpl-3", "mpl-2"],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa-4"],
    "Creative Commons Attribution-NoDerivs": ["cc-by-nd"],
    "https://creativecommons.org/licenses/by/3.0/": ["cc-by-3"],
    "Released UNDER the\nMIT License.": ["mit"],
    "the BSD 3-Clause License": ["bsd-3-clause"],
    "This is free and unencumbered software released into the public domain.": [
        "unlicense"
    ],
    "© 2020. Alle Rechte vorbehalten.": ["all-rights-reserved"],
    "© 2020. Все права защищены.": ["all-rights-reserved"],
    "SPDX-License-Identifier: BSD-2-Clause": ["bsd-2-clause"],
    "SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception": [
        "apache-2",
        "llvm-exception",
    ],
    'GPLv2, subject to the "Classpath" exception': ["gpl-2", "classpath-exception"],
    "It incorporates the terms and conditions of version 3 of the GNU General Public License": [
        "lgpl-3"
    ],
    "2. Altered source versions must be plainly marked as such": ["zlib"],
    "https://www.gnu.org/licenses/old-licenses/lgpl-2.1.html": ["lgpl-2.1"],
    "Er kam mit Apache-Hubschraubern; the general public needs a driving license.": [],
    "thunder the mit licenses, occ by ncx": [],
}


def test_assigns_most_specific_license_label(spark):
    rows = scan_licenses(documents(spark, list(LICENSE_CASES))).collect()
    assert {
        list(LICENSE_CASES)[row.doc_id]: [
            detection.label for detection in row.detections
        ]
        for row in rows
    } == LICENSE_CASES


def test_keyword_prefilter_preserves_all_rule_matches(spark):
    text = " ".join(
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ".join(LICENSE_CASES).lower())
    )
    expected = [
        (
            text.count(" ", 0, match.start()),
            text.count(" ", 0, match.end()) + 1,
            priority,
        )
        for priority, rule in enumerate(RULES)
        for match in re.finditer(f"(?<![^ ])(?:{rule.pattern})(?![^ ])", text)
    ]
    assert [
        match[:3] for match in scan_licenses(documents(spark, [text])).first().matches
    ] == sorted(expected)


@settings(max_examples=600, deadline=None)
@given(st.sampled_from(RULES), st.data())
def test_every_rule_match_contains_rule_keywords(rule, data):
    assert set(rule.keywords) <= set(
        data.draw(st.from_regex(rule.pattern, fullmatch=True)).split(" ")
    )


def test_span_containment_takes_precedence_over_rule_priority(spark):
    patterns = {
        "inner": "b",
        "right": "c d",
        "outer": "a b c",
        "same": "c d",
        "apart": "f",
    }
    rules = [
        LicenseRule(label, pattern, pattern.split(), 0.5, False)
        for label, pattern in patterns.items()
    ]
    result_df = scan_licenses(documents(spark, ["a b c", "a b c d e f", "b"]), rules)
    labels_df = result_df.select("doc_id", "detections.label")
    assert_same_rows(
        labels_df, [(0, ["outer"]), (1, ["right", "apart"]), (2, ["inner"])]
    )


def test_handles_edge_case_rows_long_texts_and_empty_tables(spark):
    result_df = scan_licenses(
        documents(
            spark, [*make_edge_case_rows("cc by nc"), (5, "x cc by nc " * 20_000)]
        )
    )
    expected = [(1, 3, 1), (1, 3, 1), (1, 2, 0), (None, 3, 1), (5, 80_000, 20_000)]
    expected += [(doc_id, 0, 0) for doc_id in (2, 3, 4, None)]
    assert_same_rows(
        result_df.selectExpr("doc_id", "n_words", "size(detections)"), expected
    )
    assert scan_licenses(documents(spark, [])).collect() == []


def test_job_matches_reference_sql_without_python_udfs_or_shuffle(spark, sample_root):
    result_df = document_licenses(spark, str(sample_root / "sf0.01"))
    assert_matches_reference_sql(
        result_df, sample_root / "sf0.01", "base_license_phrases"
    )
    assert_no_python_udfs(result_df)
    assert "Exchange" not in get_physical_plan(result_df)
    for row in result_df.filter("n_base > 0").collect():
        assert (
            set(row.base_labels.split(",")) <= set(row.labels.split(","))
            and 0 < row.score <= 1
        )
