import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plumbline.llm import queries
from plumbline.llm.equivalent_sql import BASE_LICENSE_NOTICES_SQL
from plumbline.llm.license_expressions import is_permitted, to_postfix
from plumbline.llm.licenses import (
    LICENSE_NOTICES,
    PERMISSIVE_LICENSES,
    LicenseScanner,
    scan_licenses,
)
from tests.llm.corpus import duckdb_documents, sort_rows, terms_of, make_texts_df
from tests.support import collect_sorted_rows

LICENSE_TEXT_FRAGMENTS = st.sampled_from(
    [*LICENSE_NOTICES, *" ".join(LICENSE_NOTICES).upper().split()[:90], "-", "é"]
)
OPERATORS = st.sampled_from(["and", "or"])
LICENSE_EXPRESSIONS = st.recursive(
    st.sampled_from("abcd"),
    lambda inner: st.builds("({})".format, inner)
    | st.builds("{} {} {}".format, inner, OPERATORS, inner),
)


def test_base_columns_match_sql_and_base_labels_are_preserved(spark, corpus):
    report = collect_sorted_rows(queries.license_report(spark, corpus.folder))
    assert [row[:6] for row in report] == sort_rows(
        duckdb_documents(corpus.folder).sql(BASE_LICENSE_NOTICES_SQL).fetchall()
    )
    for *_, base_labels, labels, score, _, _ in report:
        assert (
            set(base_labels.split(",")) <= {"", *labels.split(",")} and 0 <= score <= 1
        )


def test_parses_spdx_tags_and_notices_into_license_expressions():
    texts = [
        "/* SPDX-License-Identifier: (GPL-2.0+ WITH Linux-syscall-note) OR BSD-3-Clause */",
        "<!-- spdx-license-identifier: MIT -->\né © All Rights Reserved.",
        "Licensed under CC BY-NC 4.0.",
        "# SPDX-License-Identifier: MIT AND\nApache-2.0",
        "An SPDX license identifier is a tag; submit licenses, acc by.",
        None,
    ]
    scanned_df = scan_licenses(make_texts_df(texts))
    assert collect_sorted_rows(
        scanned_df, "doc_id", "labels", "expression", "permitted", "score"
    ) == [
        (
            0,
            ["bsd", "gpl"],
            "((gpl-2.0+ with linux-syscall-note) or bsd-3-clause)",
            True,
            1.0,
        ),
        (1, ["mit", "proprietary"], "mit", True, 1.0),
        (2, ["cc-by", "cc-by-nc"], "cc-by-nc", False, 0.75),
        (3, [], None, None, 0.25),
        (4, [], None, None, 0.0),
        (5, [], None, None, 0.0),
    ]
    assert collect_sorted_rows(scanned_df, "doc_id", "notices", "tags")[1] == (
        1,
        [(6, "all rights reserved", "proprietary")],
        [(0, "MIT", True)],
    )


@pytest.fixture(scope="module")
def scanner() -> LicenseScanner:
    return LicenseScanner(LICENSE_NOTICES, PERMISSIVE_LICENSES)


@pytest.mark.parametrize(
    "text, expression, permitted",
    [
        ("Creative Commons Attribution 4.0 International", "cc-by", True),
        ("Creative Commons Attribution Non-Commercial License", "cc-by-nc", False),
        ("Creative Commons Attribution-NoDerivs 3.0", "cc-by-nd", False),
        ("Creative Commons Attribution-Share Alike 3.0", "cc-by-sa", False),
        ("CC BY-No Derivative Works-NonCommercial", "cc-by-nc-nd", False),
        (
            "All rights reserved.\n\nRedistribution and use in source and binary forms, with or without",
            "bsd",
            True,
        ),
        ("All rights reserved.", "proprietary", False),
    ],
)
def test_cc_conditions_restrict_license_and_grant_overrides_all_rights_reserved(
    scanner, text, expression, permitted
):
    assert scanner.scan(text.encode())[4:6] == (expression, permitted)


@settings(max_examples=200)
@given(st.lists(LICENSE_TEXT_FRAGMENTS, max_size=9).map(" ".join))
def test_automaton_matches_brute_force_phrase_search(scanner, text):
    words = terms_of(text)
    ngrams = [
        (start, " ".join(words[start:end]))
        for end in range(len(words) + 1)
        for start in range(end)
    ]
    expected = [
        (start, phrase, LICENSE_NOTICES[phrase])
        for start, phrase in ngrams
        if phrase in LICENSE_NOTICES
    ]
    assert scanner.scan(text.encode())[1] == sorted(expected)


def test_every_notice_phrase_maps_to_its_license(scanner):
    assert {
        phrase: scanner.scan(f"({phrase.title()})".encode())[4]
        for phrase in LICENSE_NOTICES
    } == LICENSE_NOTICES


@settings(max_examples=300)
@given(LICENSE_EXPRESSIONS, st.sets(st.sampled_from("abcd")))
def test_and_or_precedence_matches_python(expression, allowed):
    assert is_permitted(to_postfix(expression), allowed) == eval(
        expression, {name: name in allowed for name in "abcd"}
    )


def test_license_exception_has_highest_precedence_and_can_be_allowed_with_its_license():
    postfix = to_postfix("MIT AND GPL-2.0 WITH Classpath-exception-2.0")
    assert postfix == ["mit", "gpl-2.0", "classpath-exception-2.0", "with", "and"]
    assert not is_permitted(postfix, {"mit", "classpath-exception-2.0"})
    assert is_permitted(postfix, {"mit", "gpl-2.0 with classpath-exception-2.0"})
    assert is_permitted(postfix, {"mit", "gpl"})


@pytest.mark.parametrize(
    "expression",
    ["", "a b", "or a", "a or", "(a", "a)", "()", "a (b)"]
    + ["a with (b)", "(a or b) with c", "a with b with c", "a or $"],
)
def test_rejects_malformed_expressions(expression):
    assert to_postfix(expression) is None


def test_deep_nesting_does_not_hit_recursion_limit():
    assert is_permitted(to_postfix("(a or " * 50_000 + "b" + ")" * 50_000), {"b"})
