"""Test quality metrics against a Python reference, and filter policies on handcrafted documents."""

import re
from collections import Counter

from tallyhouse.llm import quality_rules as rules
from tallyhouse.llm import queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_strings,
    random_words,
    stored,
    with_conflicting_columns,
)
from tests.support import physical_plan

METRIC_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"

WORDS = random_words(1, 120)
# Each text is constructed to fail exactly one quality rule.
FAILING_TEXTS = {
    "too_few_words": " ".join(WORDS[:49]) + ".",
    "repeated_words": " ".join(WORDS[:31] * 2 + WORDS[31:90]) + ".",
    "repeated_lines": " ".join(WORDS) + ".\n" + "Menu.\n" * 4,
    "short_words": " ".join(word[:2] for word in WORDS) + ".",
    "long_words": " ".join(word * 3 for word in WORDS) + ".",
    "many_symbols": "$ ".join(WORDS) + ".",
    "few_letters": " ".join(map(str, range(1000, 1100))) + ".",
    "shouting": " ".join(WORDS).upper() + ".",
    "bullet_list": "\n".join(f" - {a} {b}." for a, b in zip(WORDS[::2], WORDS[1::2])),
    "teasers": "... \n".join(WORDS),
}
CLEAN_TEXT = " ".join(WORDS) + "."


def reference_metrics(text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *random_strings(
            ["a ", "b ", "ab", "\n", "\r\n", "\t", "# ", "é\u00a0"], 300, 40
        ),
        " ".join(random_words(2, 150_000, "ab")),
        "x" * 500_000 + " " * 500_000,
    ]
    actual = collect_by_id(rules.add_quality_metrics(make_documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert tuple(
            actual[doc_id][name] for name in METRIC_COLUMNS
        ) == reference_metrics(text), doc_id
    assert actual[0].failures == actual[1].failures == rules.RULE_BITS["too_few_words"]


def test_each_rule_flags_only_its_failing_text(spark):
    actual = collect_by_id(
        rules.apply_policy(
            rules.add_quality_metrics(
                make_documents(spark, [*FAILING_TEXTS.values(), CLEAN_TEXT])
            )
        )
    )
    assert [actual[i].failed_rules for i in sorted(actual)] == [*FAILING_TEXTS, ""]
    assert [i for i in actual if actual[i].kept] == [len(FAILING_TEXTS)]


def test_policies_and_ablations_run_on_ledger_without_text(spark, tmp_path):
    texts = [
        CLEAN_TEXT,
        " ".join(WORDS),
        FAILING_TEXTS["shouting"],
        "TOO SHORT AND LOUD.",
    ]
    ledger_df = rules.write_ledger(
        make_documents(spark, texts), str(tmp_path / "ledger")
    )
    assert "text" not in ledger_df.columns
    policies = rules.MINIMAL, rules.STANDARD, rules.PROSE_ONLY
    policy_stats = collect_by_id(rules.compare_policies(ledger_df, policies), "policy")
    assert [policy_stats[policy.version][1:] for policy in policies] == [
        (3, 360),
        (2, 240),
        (1, 120),
    ]
    ablation_stats = collect_by_id(rules.ablations(ledger_df), "rule")
    assert ablation_stats.keys() == rules.QUALITY_RULES.keys()
    assert ablation_stats["shouting"][1:] == (True, 2, 3, 360)
    assert ablation_stats["too_few_words"][1:] == (True, 1, 2, 240)
    assert ablation_stats["unfinished_lines"][1:] == (False, 1, 1, 120)


def test_filter_preserves_passing_rows_without_shuffle_or_python_udf(spark):
    docs_df = with_conflicting_columns(
        spark.createDataFrame(
            [(None, CLEAN_TEXT), (None, CLEAN_TEXT), (1, None)],
            "doc_id long, text string",
        ),
        "failures",
        "n_words",
    )
    filtered_df = rules.filter_by_policy(docs_df)
    assert not re.search("Exchange|Python", physical_plan(filtered_df))
    assert filtered_df.collect() == docs_df.collect()[:2]
    assert [row.n_words for row in rules.add_quality_metrics(docs_df).collect()] == [
        120,
        120,
        0,
    ]


def test_empty_input_produces_empty_ledger(spark, tmp_path):
    ledger_df = rules.write_ledger(make_documents(spark, []), str(tmp_path / "ledger"))
    assert (
        rules.apply_policy(ledger_df).count() == rules.ablations(ledger_df).count() == 0
    )


def test_query_matches_reference_metrics_and_quality_labels(spark, medium_folder):
    actual = collect_by_id(queries.quality_ledger(spark, medium_folder))
    for doc in stored(medium_folder, "documents"):
        row = actual[doc["doc_id"]]
        assert tuple(row[name] for name in METRIC_COLUMNS) == reference_metrics(
            doc["text"]
        )
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
    for label in stored(medium_folder, "labels"):
        row = actual[label["doc_id"]]
        assert row.kept == (label["quality"] == 1 and not row.base_failed)
