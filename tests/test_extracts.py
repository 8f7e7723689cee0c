"""Tests for reading CSV extracts. The malformed lines are synthetic test data."""

import gzip

import pytest
from pyspark.errors import PySparkException

from tallyhouse.sources import extracts
from tallyhouse.sources.extracts import parse_lines, read_extract, read_lines
from tests.support import assert_rows, collect_rows, table

KEY_VALUE_SCHEMA = {"key": "string", "value": "string"}


def test_only_the_first_line_of_each_file_is_a_header(spark, tmp_path):
    (tmp_path / "recurring.csv").write_bytes(b"K,V\r\na,1\r\nK,V\r\n")
    (tmp_path / "blank_header.csv").write_bytes(b"\nb,2")
    (tmp_path / "marked.csv").write_bytes("\ufeffK,V\nc,3\n".encode())
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"K,V\nd,4\n"))
    (tmp_path / "empty.csv").write_bytes(b"")
    for number in range(20):
        (tmp_path / f"header_only_{number}.csv").write_bytes(b"K,V\n")
    df = read_extract(spark, KEY_VALUE_SCHEMA, str(tmp_path)).select(*KEY_VALUE_SCHEMA)
    assert_rows(df, [("a", "1"), ("K", "V"), ("b", "2"), ("c", "3"), ("d", "4")])


def test_header_detection_ignores_and_preserves_session_config(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionNum", 1)
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.executor.memory", "3g")
    session.conf.unset("spark.sql.legacy.setCommandRejectsSparkCoreConfs")
    original_conf = session.conf.getAll
    for name in "abc":
        (tmp_path / name).write_text(f"header\n{name}")
    assert_rows(
        read_lines(session, str(tmp_path)).select("line_text"), [("a",), ("b",), ("c",)]
    )
    assert session.conf.getAll == original_conf


def test_multi_block_read_skips_only_the_header(spark, tmp_path):
    lines = [f"line {number}" for number in range(100)]
    (tmp_path / "long.csv").write_text("\n".join(lines))
    rows = collect_rows(
        read_lines(spark, str(tmp_path), block_bytes=64).select(
            "block_start", "line_text"
        )
    )
    assert len({start for start, _ in rows}) > 10
    assert sorted(text for _, text in rows) == sorted(lines[1:])


@pytest.mark.parametrize("block_bytes", [200, 1000])
def test_rejected_line_numbers_are_relative_to_each_file(
    spark, tmp_path, monkeypatch, block_bytes
):
    monkeypatch.setattr(extracts, "_MAX_BLOCK_BYTES", block_bytes)
    for name, bad_line_no in ("a.csv", 190), ("b.csv", 2):
        lines = [
            "damaged" if n == bad_line_no else f"key,{n}" * (n % 7 > 0)
            for n in range(1, 201)
        ]
        (tmp_path / name).write_text("\n".join(lines))
    rejected_df = read_extract(spark, KEY_VALUE_SCHEMA, str(tmp_path)).dropna(
        subset=["reason"]
    )
    assert_rows(
        rejected_df.selectExpr("right(file_path, 5)", "line_no"),
        [("a.csv", 190), ("b.csv", 2)],
    )
    with pytest.raises(PySparkException, match="field_count in line 190 of .*a.csv"):
        extracts.fail_on_rejected(
            read_extract(spark, KEY_VALUE_SCHEMA, str(tmp_path / "a.csv"))
        ).collect()


def test_preserves_raw_text_and_reports_rejected_line_locations(spark, tmp_path):
    (tmp_path / "odd.csv").write_bytes(b'K,V\n "a" ,x\ry\r\n,\n\r\n  \n"b,c",d\r\n')
    df = read_extract(spark, KEY_VALUE_SCHEMA, str(tmp_path))
    assert_rows(
        df.where("reason IS NULL").select(*KEY_VALUE_SCHEMA),
        [(' "a" ', "x\ry"), (None, None)],
    )
    rejected_df = df.where("file_path LIKE '%/odd.csv'").select(
        "line_no", "line_text", "reason"
    )
    assert_rows(
        rejected_df, [(5, "  ", "field_count"), (6, '"b,c",d\r', "field_count")]
    )


def test_reports_first_applicable_rejection_reason(spark):
    cases = [
        ("-1,abc,2024-02-29", None),
        (",,\r", None),
        ("x,abcd", "field_count"),
        ("1.0,abcd,", "bad_value"),
        ("2147483648,,", "bad_value"),
        ("1,,2023-02-29", "bad_value"),
        ("1,,2024-02-29\r\r", "bad_value"),
        ("1,abcd,", "too_long"),
    ]
    lines_df = table(spark, "line_text string", [case[:1] for case in cases])
    parsed_df = parse_lines(
        lines_df, {"n": "int", "s": "string", "d": "date"}, max_length=3
    )
    assert_rows(parsed_df.select("line_text", "reason"), cases)
