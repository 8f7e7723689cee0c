"""Test PII detectors against reference regexes, and pattern bootstrapping on a synthetic corpus.

All addresses and numbers are fictitious.
"""

import re
from hashlib import sha256

from tallyhouse.llm import queries
from tallyhouse.llm.personal_data import (
    DISCOVERED_KIND,
    BootstrapSettings,
    find_personal_data,
    redact,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_strings,
    stored,
    with_conflicting_columns,
)
from tests.support import assert_rows, physical_plan, table


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value):
    terms = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    )
    return 12 <= len(extract_digits(value)) <= 19 and sum(terms) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (regex, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(regex, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_discovered_values(df):
    rows = df.collect()
    return {
        r.text[span.start : span.end]
        for r in rows
        for span in r.spans
        if span.kind == DISCOVERED_KIND
    }


def test_detectors_match_reference_regexes(large_scale):
    fragments = [
        "a@b.c",
        "@",
        "x",
        "_",
        "+",
        ".",
        "-",
        " ",
        "(",
        "1.2",
        "0255.",
        "256.",
        "0000",
        "42",
        "😀",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f+g@h.i",
        "1.2.3.4.5.6.7.8",
        *random_strings(fragments, 600, 40),
    ]
    texts += random_strings(["+1", "0000 ", "4242", "-", "18", ".", "é"], 300, 20)
    actual = collect_by_id(find_personal_data(make_documents(large_scale, texts)))
    assert {
        span.kind for row in actual.values() for span in row.spans
    } >= REFERENCE_DETECTORS.keys()
    for doc_id, text in enumerate(texts):
        detected = [
            span for span in actual[doc_id].spans if span.kind != DISCOVERED_KIND
        ]
        assert detected == reference_spans(text), text


def test_very_long_texts_take_linear_time(spark):
    texts = [
        "a" * 300_000 + " @",
        "1" * 300_000,
        "1 " * 100_000,
        "x@" + "y." * 100_000 + "z",
    ]
    actual = collect_by_id(
        find_personal_data(make_documents(spark, [*texts, "é a@b.cd " * 5000]))
    )
    assert [len(actual[doc_id].spans) for doc_id in range(5)] == [0, 0, 0, 1, 5000]


def test_bootstrapping_discovers_new_identifiers_from_seeds(spark):
    local_numbers = [f"555-01{n:02}" for n in range(8)]
    texts = [
        *(f"Please ring +1 202 555 01{n:02} today" for n in range(60)),
        *(f"Please ring {number} after hours" for number in local_numbers),
        "Desk X7-4410 after hours",
        *(f"Built as release 2024.{n} upstream" for n in range(10)),
        *(f"The {word} covid-19 {word}s" for word in ("wave", "test", "ward")),
        *["Please ring covid-19 today"] * 50,
    ]
    docs_df = make_documents(spark, texts)
    assert collect_discovered_values(
        find_personal_data(docs_df, settings=BootstrapSettings(0.6, 3, 1))
    ) == set(local_numbers)
    assert collect_discovered_values(
        find_personal_data(docs_df, settings=BootstrapSettings(0.6))
    ) == {*local_numbers, "X7-4410"}


def test_identifiers_with_digit_groups_are_redacted_as_one_span(spark):
    grouped_numbers = [
        "020 7946 0958",
        "(020) 7946 0959",
        "0044 (0)20 7946-0960",
        "(202)555-0161",
        "202-555 0162",
        "12 34 56",
        "XY12 3456 78",
    ]
    texts = [f"Please ring {number}." for number in grouped_numbers]
    texts += [
        "Please ring 020 7946 0963 (24 hours)",
        "Please ring 020 7946 0965 10.0.0.1",
    ]
    non_pii_texts = ["Please ring 1 2 3.", "Harvests of 2019 2020 2021 were poor"]
    seed_texts = [f"Please ring +1 202 555 01{n:02} today" for n in range(60)]
    redacted = collect_by_id(
        redact(make_documents(spark, texts + non_pii_texts + seed_texts))
    )
    assert [redacted[n].text for n in range(len(redacted))] == [
        *["Please ring [IDENTIFIER]."] * len(grouped_numbers),
        "Please ring [IDENTIFIER] (24 hours)",
        "Please ring [IDENTIFIER] [IP]",
        *non_pii_texts,
        *["Please ring [PHONE] today"] * len(seed_texts),
    ]


def test_detects_known_identifier_adjacent_to_number(spark):
    docs_df = make_documents(
        spark, ["Badge EMP0001 12 times", "Gate 7 550-123 10.0.0.1"]
    )
    seeds_df = table(spark, "value string", [("EMP0001",), ("550-123",)])
    assert collect_discovered_values(find_personal_data(docs_df, seeds_df)) == {
        "EMP0001",
        "550-123",
    }


def test_custom_seeds_bootstrap_new_patterns(spark):
    badges = [f"EMP{n:04}" for n in range(10)]
    docs_df = make_documents(
        spark, [f"Staff badge {badge} was used" for badge in badges]
    )
    seeds_df = table(spark, "value string", [(badge,) for badge in [*badges[:9], None]])
    assert collect_discovered_values(find_personal_data(docs_df, seeds_df)) == set(
        badges
    )


def test_redaction_changes_only_detected_spans(spark):
    email_text = "😀 a@example.org\ufeff, 10.0.0.1"
    overlapping_text = "+4242 4242 4242."
    rows = [
        (1, email_text),
        (1, email_text),
        (1, overlapping_text),
        (None, "version 3"),
        (2, None),
        (3, ""),
    ]
    docs_df = with_conflicting_columns(
        table(spark, "doc_id bigint, text string", rows), "spans", "value"
    )
    redacted_df = redact(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert "Python" not in physical_plan(redacted_df)
    expected = [*[(1, "😀 [EMAIL]\ufeff, [IP]")] * 2, (1, "[PHONE]."), *rows[3:]]
    assert_rows(
        redacted_df.select("doc_id", "text", "spans"),
        [(*row, "mine") for row in expected],
    )


def test_redaction_handles_empty_input(spark):
    assert redact(make_documents(spark, [])).collect() == []


def test_query_digests_match_reference(spark, test_data):
    folder = str(test_data / "sf0.001")
    actual = collect_by_id(queries.personal_data_spans(spark, folder))
    for doc in stored(folder, "documents"):
        spans, row = reference_spans(doc["text"]), actual[doc["doc_id"]]
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        ]
        assert row[1:6] == (
            *counts,
            sha256(",".join(serialized_spans).encode()).hexdigest(),
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
