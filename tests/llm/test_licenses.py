"""Test template matching against equivalent regular expressions and on published license text."""

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, sort_array

from sensorlake.llm import jobs, sql
from sensorlake.llm.license_templates import KEY_PHRASES, LICENSES
from sensorlake.llm.licenses import Automaton, Template, scan_licenses
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    Doc,
    create_docs_df,
    make_edge_case_docs,
    plain_words,
    get_physical_plan,
    prose,
    run_reference_sql,
)

# The copyright holder in this license text is fictional.
ISC_LICENSE_TEXT = """
 * Permission to use, copy, modify, and distribute this software for any purpose with or without
 * fee is hereby granted, provided that the above copyright notice and this permission notice appear
 * in all copies. The software is provided “as is” and Example Works Ltd. disclaims all warranties
 * with regard to this software including all implied warranties of merchantability and fitness. In
 * no event shall the author be liable for any special, direct, indirect, or consequential damages
 * or any damages whatsoever resulting from loss of use, data or profits, whether in an action of
 * contract, negligence or other tortious action, arising out of or in connection with the use or
 * performance of this software.
"""

TEMPLATE_TO_REGEX = {
    "a a": "aa",
    "a [b] c": "ab?c",
    "[c [c]] {a|b b} <any:0-2> c": "(cc?)?(a|bb).{0,2}c",
    "b {a [b|c]|c} <rest:1-3>": "b(a[bc]?|c).{1,3}",
}


def expected_matches(doc):
    letters, matches = "".join(plain_words(doc.text)), []
    spans = [(start, end) for end in range(len(letters) + 1) for start in range(end)]
    for label, regex in TEMPLATE_TO_REGEX.items():
        matched_spans = {
            span for span in spans if re.fullmatch(regex, letters[slice(*span)])
        }
        maximal_spans = [
            (a, b)
            for a, b in matched_spans
            if not any(c <= a and b <= d for c, d in matched_spans - {(a, b)})
        ]
        matches += [
            {"label": label, "first_word": a, "n_words": b - a}
            for a, b in maximal_spans
        ]
    matched_positions = {
        match["first_word"] + n for match in matches for n in range(match["n_words"])
    }
    return (
        doc.doc_id,
        len(matched_positions),
        sorted(matches, key=lambda match: match["first_word"]),
    )


def test_automata_match_equivalent_regexes(spark):
    rng = random.Random(0)
    docs = [
        Doc(n, ", ".join(rng.choices("aAbcd", k=rng.randint(0, 14))))
        for n in range(300)
    ]
    scanned_df = scan_licenses(
        create_docs_df(spark, docs),
        [Template(markup, markup) for markup in TEMPLATE_TO_REGEX],
    )
    assert_rows(
        scanned_df.select("doc_id", "n_matched", "matches"), map(expected_matches, docs)
    )


def test_license_match_requires_exact_mandatory_wording(spark):
    cases = {
        ISC_LICENSE_TEXT: ["isc"],
        ISC_LICENSE_TEXT.replace("any purpose", "any peaceful purpose"): [],
        ISC_LICENSE_TEXT.replace("the author", prose(1, 13)): [],
        "Released under the terms of the MIT licence.": ["mit"],
        "# SPDX-License-Identifier: Apache-2.0": ["apache-2.0"],
        "Licensed under the GNU Lesser General Public License v2.1": [
            "gpl",
            "lgpl-2.1",
        ],
        "CC BY-NC-SA 4.0; all rights\nreserved": [
            "cc-by",
            "cc-by-nc-sa-4.0",
            "reserved",
        ],
        "accc by, cc byé, all rights": [],
        f"{prose(2, 200_000)} ALL_RIGHTS_RESERVED": ["reserved"],
    }
    docs_df = create_docs_df(spark, [Doc(n, text) for n, text in enumerate(cases)])
    scanned_df = scan_licenses(docs_df, KEY_PHRASES + LICENSES)
    assert_rows(
        scanned_df.select("doc_id", sort_array("matches.label")),
        enumerate(cases.values()),
    )


def test_edge_case_documents_are_preserved_with_no_matches(odd_docs, no_docs):
    scanned_df = scan_licenses(odd_docs, LICENSES).select(
        "doc_id", "n_words", "matches"
    )
    assert_rows(
        scanned_df,
        [(doc.doc_id, len(plain_words(doc.text)), []) for doc in make_edge_case_docs()],
    )
    assert_rows(scan_licenses(no_docs, LICENSES).select("matches"), [])
    assert scan_licenses(odd_docs, []).agg(F.max("n_matched")).first()[0] == 0


@pytest.mark.parametrize(
    "markup", ["", "[a]", "<any:1-2> a", "a [b", "a {b]", "a | b", "a <b>"]
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        Automaton(markup)


def test_job_matches_reference_sql_and_adds_labels(spark, plant_dir):
    findings_df = jobs.license_findings(spark, plant_dir)
    assert "Exchange" not in get_physical_plan(findings_df)
    columns, expected = run_reference_sql(sql.KEY_PHRASE_POSITIONS, plant_dir)
    assert_rows(findings_df.select(*columns), expected)
    distinct_findings = set(
        collect_rows(findings_df.select("base_labels", "labels", ceil("score")))
    )
    assert distinct_findings >= {("", "", 0), ("", "mit", 1), ("gpl", "gpl,gpl-3.0", 1)}
