"""Tests for writing token ids to ORC and reading them back."""

import os
import zlib

import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tallyhouse.llm.pieces import read_tokenizer
from tallyhouse.llm.token_store import read_tokens, write_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_strings,
    random_words,
    stored,
    with_conflicting_columns,
)
from tests.support import physical_plan, table


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_round_trip_preserves_token_ids_and_offsets(large_scale, tmp_path, file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    fragments = ["it", "'s", " ", "\n", "7", "é", "?", "<|endoftext|>"]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_strings(fragments, 300, 12),
        " ".join(random_words(1, 30_000)),
    ]
    docs = with_conflicting_columns(
        make_documents(large_scale, texts), "tie", "source", "shard"
    )
    write_tokens(docs, str(tmp_path), end_id=7, tokenizer_path=path)
    actual = collect_by_id(read_tokens(large_scale, str(tmp_path)))
    tokenizer, offset = Tokenizer.from_file(path), 0
    assert len(list(tmp_path.glob("tokens/*.orc"))) > 1
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        assert actual[doc_id] == (doc_id, offset, len(ids), ids)
        offset += len(ids)


def test_stores_all_rows_with_null_or_duplicate_doc_ids(large_scale, tmp_path):
    rows = [(2, "b"), (None, "a a"), *[(1, "a")] * 400]
    docs = table(large_scale, "doc_id bigint, text string", rows).repartition(8)
    write_tokens(docs, str(tmp_path), end_id=0)
    actual = sorted(
        read_tokens(large_scale, str(tmp_path)).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in actual] == [None, *[1] * 400, 2]
    assert [row.start for row in actual] == [0, *range(3, 805, 2)]
    shards = large_scale.read.orc(str(tmp_path / "shards")).collect()
    assert max(shard.n_docs for shard in shards) < 200


def test_empty_input_writes_empty_store(spark, tmp_path):
    write_tokens(make_documents(spark, []), str(tmp_path), end_id=0)
    assert read_tokens(spark, str(tmp_path)).collect() == []


def test_files_have_stripes_indexes_and_bloom_filters(spark, tmp_path):
    words = random_words(2, 5000)
    docs = make_documents(spark, [" ".join(words[i : i + 30]) for i in range(4000)])
    write_tokens(docs, str(tmp_path), end_id=0, stripe_bytes=1 << 16)
    jvm = spark._jvm.org.apache
    largest_file = max(tmp_path.glob("tokens/*.orc"), key=os.path.getsize)
    options = jvm.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    reader = jvm.orc.OrcFile.createReader(
        jvm.hadoop.fs.Path(str(largest_file)), options
    )
    assert len(reader.getStripes()) > 1
    footer = reader.rows().readStripeFooter(reader.getStripes()[0])
    streams = {
        (stream.getColumn(), stream.getKind().name())
        for stream in footer.getStreamsList()
    }
    column_id = reader.getSchema().findSubtype("doc_id").getId()
    assert {(column_id, "ROW_INDEX"), (column_id, "BLOOM_FILTER_UTF8")} <= streams
    assert (
        footer.getColumns(reader.getSchema().getMaximumId()).getKind().name()
        == "DIRECT_V2"
    )
    filtered_df = read_tokens(spark, str(tmp_path), [5, 3999, 9999])
    assert "PushedFilters: [In(doc_id" in physical_plan(filtered_df)
    assert collect_by_id(filtered_df).keys() == {5, 3999}


def test_query_checksums(spark, test_data):
    folder = str(test_data / "sf0.001")
    tokenizer = Tokenizer.from_str(read_tokenizer())
    offset = 0
    actual = collect_by_id(queries.stored_tokens(spark, folder))
    for doc in sorted(stored(folder, "documents"), key=lambda doc: doc["doc_id"]):
        ids = [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 0]
        checksum = zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
        assert actual[doc["doc_id"]][1:] == (offset, len(ids), checksum)
        offset += len(ids)
