"""Tests for credential scanning. All keys, passwords and hosts are fake."""

import hashlib
import re

import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pledgecast.llm import queries
from pledgecast.llm.credentials import (
    DETECTORS,
    SECRET,
    Detector,
    CredentialScanner,
    find_credentials,
    redact_credentials,
)
from tests.llm.support import EDGE_CASE_ROWS, make_documents, query_rows
from tests.support import assert_same_rows, get_physical_plan, rows

ACCESS_ID = "AKIA" + "MADEUP0123456789"
OPAQUE = "madeUp/Zq8Lx3Vw9Kj2Hg7Fs4Rt6Yn1Bc5Mi0OoP"
ASSIGNMENT = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
FRAGMENTS = [
    "Token",
    "api_key",
    "ſecret",
    "=",
    ": ",
    '"',
    " ",
    "é",
    "AKIA",
    "ABCD1234",
    "0a1b2c3d",
]


def reference_secret_spans(text: str) -> list[tuple[str, int, int]]:
    matches_by_kind = {
        "assign": [
            m for m in re.finditer(ASSIGNMENT, text, re.I | re.A) if len(m[2]) >= 6
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    }
    spans = [
        (kind, *m.span()) for kind, matches in matches_by_kind.items() for m in matches
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_kinds(text: str) -> list[str]:
    return [part.kind for part in CredentialScanner().scan(text)]


@settings(max_examples=300, database=None, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_strong_parts_match_regex_reference(text):
    parts = [
        (part.kind, part.start, part.end)
        for part in CredentialScanner().scan(text)
        if not part.weak
    ]
    assert parts == reference_secret_spans(text)


def test_credential_spans_query_matches_regex_reference(spark, data_dir):
    results = {
        row.doc_id: row for row in queries.credential_spans(spark, data_dir).collect()
    }
    records = query_rows(data_dir, "SELECT doc_id, text FROM documents")
    assert len(results) == len(records) and any(row.spans for row in results.values())
    for doc_id, text in records:
        expected = [
            f"{kind}:{start}:{end}" for kind, start, end in reference_secret_spans(text)
        ]
        counts = [
            sum(s.startswith(kind) for s in expected)
            for kind in ("assign", "access", "hex")
        ]
        digest = hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert results[doc_id][1:5] == (*counts, digest)
        assert set(expected) <= set(results[doc_id].spans.split(","))


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (f"checksum {OPAQUE}", []),
        ("user = ada, see https://db.example.test/help", []),
        (f"{OPAQUE} pwd=hunter2", []),
        (f"{ACCESS_ID}\n{OPAQUE}", ["access", "opaque"]),
        (f"{ACCESS_ID} {'a-long-but-ordinary-slug-' * 2}", ["access"]),
        (
            "DB_HOST=db.example.test\nDB_USER=ada\nDB_PASS=hunter2",
            ["host", "account", "passcode"],
        ),
        ("postgres://ada:hunter2@db.example.test/app", ["url", "url_password"]),
        ("login: ada password: hunter22", ["account", "assign"]),
    ],
)
def test_weak_parts_require_complementary_part(text, expected):
    assert scan_kinds(text) == expected


@pytest.mark.parametrize("gap", ["\n\n", "\r\n \r\n", "\n[other profile]\n", "\n---\n"])
def test_parts_are_not_linked_across_scope_boundaries(gap):
    assert (
        scan_kinds(ACCESS_ID + gap + OPAQUE)
        == scan_kinds(OPAQUE + gap + ACCESS_ID)
        == ["access"]
    )


def test_parts_are_not_linked_beyond_configured_distance():
    for text in (ACCESS_ID + " " * 301 + OPAQUE, OPAQUE + " " * 301 + ACCESS_ID):
        assert [part.kind for part in CredentialScanner(reach=300).scan(text)] == [
            "access"
        ]


def test_parts_link_to_nearest_partner_across_long_section():
    text = (
        "[db]\nuser=ada\nhost=db.example.test\n" + "retries=3\n" * 500 + "pwd=hunter2"
    )
    assert scan_kinds(text) == ["account", "host", "passcode"]
    assert not re.search("ada|example|hunter2", CredentialScanner().redact(text, "#"))
    *_, secret, identifier = CredentialScanner().scan(f"{text}\nuser=bob")
    assert secret.partner_start == identifier.start


@pytest.mark.parametrize(
    "key",
    [
        "9F3A7C1E5B2D8046A1C3E5F79B0D2468",
        "0x9F3A7C1E5B2D8046A1C3E5F79B0D2468",
        "3f2b8c1e-7a4d-4e96-b05c-d19f6a27e843",
        "live_3F2B8C1E-7A4D-4E96-B05C-D19F6A27E843",
        "MADEUP7Q2XK4MZ3AU6DPE5WQ7XK2RT4B",
    ],
)
def test_key_detection_accounts_for_alphabet_and_length(key):
    assert (
        scan_kinds(f"{ACCESS_ID} {key}") == ["access", "opaque"]
        and scan_kinds(key) == []
    )


@pytest.mark.parametrize(
    "value",
    [
        "AB" * 20,
        "-" * 40,
        "00000000-0000-0000-0000-000000000000",
        "how-to-configure-the-database-server",
    ],
)
def test_placeholders_and_slugs_are_not_detected_as_keys(value):
    assert scan_kinds(f"{ACCESS_ID} {value}") == ["access"]


def test_linked_parts_reference_each_other():
    secret, identifier = CredentialScanner().scan("🚀" + OPAQUE + " " * 300 + ACCESS_ID)
    assert (
        (secret.start, secret.partner_start)
        == (identifier.partner_start, 341)
        == (1, 341)
    )


def test_edge_case_rows_pass_through_and_long_texts_are_fully_scanned(spark):
    long_text = EDGE_CASE_ROWS[-1][1]
    input_df = make_documents(
        spark, [*EDGE_CASE_ROWS, (8, f'{long_text} token = "{"0a" * 20}" {ACCESS_ID}')]
    )
    counts_df = find_credentials(input_df).select("doc_id", F.size("parts"))
    assert_same_rows(
        counts_df.collect(), [*((doc_id, 0) for doc_id, _ in EDGE_CASE_ROWS), (8, 3)]
    )

    input_df = input_df.withColumn("n_chars", F.lit(-1).cast("long"))
    redacted_df = redact_credentials(input_df, length_column="n_chars")
    expected_text = f'{long_text} [REDACTED]" [REDACTED]'
    assert redacted_df.dtypes == input_df.dtypes
    assert (
        "Exchange" not in get_physical_plan(redacted_df)
        and get_physical_plan(redacted_df).count("EvalPython") == 1
    )
    assert_same_rows(
        rows(redacted_df, "doc_id", "text", "n_chars"),
        [
            *((*row, -1) for row in EDGE_CASE_ROWS),
            (8, expected_text, len(expected_text)),
        ],
    )


def test_prefilter_skips_texts_without_candidate_credentials(spark):
    class FailingScanner(CredentialScanner):
        def scan(self, content):
            raise ValueError("a harmless text was scanned")

    records = [
        *EDGE_CASE_ROWS,
        (8, "Key facts: user = ada has a password, see https://example.test"),
    ]
    input_df = make_documents(spark, records)
    result_df = find_credentials(input_df, FailingScanner())
    assert_same_rows(result_df.collect(), [(doc_id, []) for doc_id, _ in records])
    assert_same_rows(
        rows(redact_credentials(input_df, FailingScanner()), "doc_id", "text"), records
    )


@settings(max_examples=500, database=None, deadline=None)
@given(
    st.tuples(
        st.text(max_size=2),
        st.sampled_from(
            ["PassWd", "API_key", "ſecret", "Pin", "\u212aey", "pwd", "://é", "AKIA"]
        ),
        st.sampled_from(["", "=", ":", '" : "', "'='", "\t="]),
        st.sampled_from(
            ["", "\v", "é森🚀\0", "\x85\xa0\u2028\x1c", "0a" * 12, ACCESS_ID, OPAQUE]
        ),
        st.text("aZ9-@ \n\ufffd", max_size=8),
    ).map("".join)
)
def test_prefilter_matches_all_secrets_and_strong_parts(text):
    for detector in DETECTORS:
        if (detector.role == SECRET or not detector.weak) and any(detector.find(text)):
            for scanner in (CredentialScanner(), CredentialScanner((detector,))):
                assert pc.match_substring_regex(text, scanner.cue()).as_py()


def test_prefilter_does_not_change_results(spark):
    texts = [
        None,
        "",
        "USER=ada\nPIN=é森🚀é",
        "db://:hunter2@x host=x",
        ACCESS_ID,
        "0a" * 12,
    ] * 2
    # Deliberately corrupted synthetic text: the password consists of invalid UTF-8 bytes.
    text_col = F.coalesce(
        "text", F.lit(b"user=ada pwd=\xff\xff\xff\xff").cast("string")
    )
    input_df = (
        make_documents(spark, enumerate(texts)).withColumn("text", text_col).coalesce(1)
    )
    decoded_texts = [
        "user=ada pwd=" + "\ufffd" * 4 if text is None else text for text in texts
    ]
    actual = [list(map(tuple, parts)) for _, parts in rows(find_credentials(input_df))]
    assert (
        actual == [CredentialScanner().scan(text) for text in decoded_texts]
        and sum(map(bool, actual)) == 10
    )


@pytest.mark.parametrize("pattern", [r"(?<=id )(\d)\1{5}", r"7{,6}7"])
def test_custom_pattern_uses_python_regex_semantics(spark, pattern):
    scanner = CredentialScanner((*DETECTORS, Detector("custom", SECRET, pattern)))
    redacted_df = redact_credentials(
        make_documents(spark, [(1, "id 777777")]), scanner, "#"
    )
    assert rows(redacted_df, "text") == [("id #",)]


def test_empty_input_returns_no_rows(spark):
    assert find_credentials(make_documents(spark, [])).collect() == []
