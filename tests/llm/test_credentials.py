"""Tests for secret scanning. All keys, passwords and hosts are fake."""

import random

import pytest

from isotherm.llm.credentials import BASE_KINDS, find_credentials
from tests.llm import brute_force
from tests.llm.corpora import make_edge_case_rows, sort_rows, make_documents_df

ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
SECRET_KEY = "MadeUp/ForTheTest+0123456789MadeUp000000"

# Maps each input text to its expected matches as (kind, matched text, linked).
CASES = {
    f"the key {SECRET_KEY} alone": [],
    "user=ada and host: db.example.org": [],
    "pwd=abc pin=1234": [],
    f"{ACCESS_KEY_ID} {SECRET_KEY}": [
        ("access", ACCESS_KEY_ID, True),
        ("opaque", SECRET_KEY, True),
    ],
    f"{ACCESS_KEY_ID}\n\n{SECRET_KEY}": [("access", ACCESS_KEY_ID, False)],
    f"{ACCESS_KEY_ID}\n[other]\n{SECRET_KEY}": [("access", ACCESS_KEY_ID, False)],
    f"{ACCESS_KEY_ID}{'😀' * 200}{SECRET_KEY}": [
        ("access", ACCESS_KEY_ID, True),
        ("opaque", SECRET_KEY, True),
    ],
    f"{ACCESS_KEY_ID}{'😀' * 201}{SECRET_KEY}": [
        ("access", ACCESS_KEY_ID, True),
        ("opaque", SECRET_KEY, True),
    ],
    "host=db.example.org:5432\nuser=ada\npassword=abc": [
        ("host", "host=db.example.org:5432", True),
        ("account", "user=ada", True),
        ("passphrase", "password=abc", True),
    ],
    "see postgres://ada:madeup@db.example.org/x": [
        ("url", "postgres://ada:madeup@db.example.org", True),
        ("userinfo", "ada:madeup", True),
    ],
    f"https://api.example.org/v1 Token: '{SECRET_KEY}'": [
        ("url", "https://api.example.org", True),
        ("assign", f"Token: '{SECRET_KEY}", True),
    ],
    f"login={SECRET_KEY[7:]}": [],
}


def test_weak_matches_require_complementary_match_in_scope(spark):
    result = dict(
        find_credentials(make_documents_df(spark, list(enumerate(CASES)))).collect()
    )
    actual = {
        text: [
            (span.kind, text[span.start : span.end], span.linked)
            for span in result[doc_id]
        ]
        for doc_id, text in enumerate(CASES)
    }
    assert actual == CASES


def test_links_distant_matches_only_within_same_scope(spark):
    comments = "\n# a remark that stands between the parts" * 500 + "\n"
    login = f"login={SECRET_KEY[7:]}"
    expected = {
        f"{ACCESS_KEY_ID}{comments}{SECRET_KEY}": [("access", True), ("opaque", True)],
        f"pin=1234{comments}host=db.example.org": [
            ("passphrase", True),
            ("host", True),
        ],
        f"{ACCESS_KEY_ID}{comments}[other]{comments}{SECRET_KEY}": [("access", False)],
        f"pin=1234{comments}{SECRET_KEY}": [],
        f"{login}{comments}pin=1234": [("account", True), ("passphrase", True)],
        f"{login}{comments}{login}": [("account", True), ("opaque", True)] * 2,
        "pin=1234 " * 3000
        + "user=ada": [("passphrase", True)] * 3000
        + [("account", True)],
    }
    result = sorted(
        find_credentials(make_documents_df(spark, list(enumerate(expected)))).collect()
    )
    actual = [[(span.kind, span.linked) for span in row.spans] for row in result]
    assert actual == list(expected.values())


def test_reach_is_measured_in_code_points(spark):
    rows = [(gap, f"{ACCESS_KEY_ID}{'😀' * gap}{SECRET_KEY}") for gap in (200, 201)]
    result = find_credentials(make_documents_df(spark, rows), reach=200).collect()
    actual = {
        row.doc_id: [(span.kind, span.linked) for span in row.spans] for row in result
    }
    assert actual == {
        200: [("access", True), ("opaque", True)],
        201: [("access", False)],
    }


def test_base_spans_match_brute_force_on_edge_cases(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_KEY",
        "passwd",
        "to\N{KELVIN SIGN}en",
        "=",
        ": ",
        " ",
        '"',
        "\n",
        "é😀",
    ]
    fragments += ["AKIA", "A1B2C3D4", "0123456789ab", "x"]
    rows = [(n, "".join(rng.choices(fragments, k=60))) for n in range(100, 500)]
    rows += [*make_edge_case_rows(), rows[0], (100, rows[1][1]), (None, rows[2][1])]
    rows.append((1000, f"{ACCESS_KEY_ID} user=ada secret=madeup " * 3000))
    actual = [
        (
            row.doc_id,
            [(s.kind, s.start, s.end) for s in row.spans if s.kind in BASE_KINDS],
        )
        for row in find_credentials(make_documents_df(spark, rows)).collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, brute_force.find_standalone_secrets(text)) for doc_id, text in rows
    )


def test_assignment_value_offset_excludes_key_name(spark):
    text = f"é \"ApiKey\" : '==made.up' user=ada {ACCESS_KEY_ID}"
    (row,) = find_credentials(make_documents_df(spark, [(1, text)])).collect()
    assert [text[span.value : span.end] for span in row.spans] == [
        "==made.up",
        "ada",
        ACCESS_KEY_ID,
    ]


def test_rejects_non_positive_reach(spark):
    with pytest.raises(ValueError):
        find_credentials(make_documents_df(spark, []), reach=0)
