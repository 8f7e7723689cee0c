"""Test the NumPy BPE encoder and decoder against the tokenizers library."""

import os
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import bpe, pieces, queries
from tallyhouse.llm.blocks import TextBlock
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_strings,
    stored,
    with_conflicting_columns,
)
from tests.support import physical_plan

TEXT_FRAGMENTS = [
    *(
        "a",
        "the",
        "s",
        "ll",
        "re",
        "'",
        "'s",
        "'ve",
        "1",
        "42",
        "!",
        "...",
        "é",
        "😀",
        "\u0301",
    ),
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\u00a0",
        "\u3000",
        "\x1c",
        "<|endoftext|>",
        "<|",
        "endoftext|>",
    ),
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(pieces.read_tokenizer())


def assert_same_token_ids(vocabulary, library, texts):
    encoder = pieces.PieceEncoder(vocabulary.encode_words, vocabulary.specials)
    ids = encoder(pa.array(texts, pa.string()))
    for text, actual in zip(texts, ids.to_pylist(), strict=True):
        assert actual == library.encode(text, add_special_tokens=False).ids, repr(
            text[:80]
        )
    assert vocabulary.decode(ids).to_pylist() == texts


def test_encodes_whitespace_contractions_and_special_tokens(vocabulary, library):
    assert_same_token_ids(vocabulary, library, random_strings(TEXT_FRAGMENTS, 5000, 10))


def test_encodes_very_long_words(vocabulary, library):
    runs = [char * n for char in "a-0 \n" for n in (2, 3, 5, 64, 65, 20_001)]
    assert_same_token_ids(
        vocabulary, library, [*runs, *random_strings(list("etaoinshr"), 2, 20_000)]
    )


@settings(deadline=None, max_examples=60, database=None)
@given(texts=st.lists(st.text(), max_size=8))
def test_encodes_arbitrary_text(vocabulary, library, texts):
    assert_same_token_ids(vocabulary, library, texts)


def test_unicode_pre_tokenization_matches_library(library):
    code_points = (p for p in range(0x34000) if not 0xD800 <= p < 0xE000)
    text = "".join(map(chr, code_points))
    bounds = pieces.piece_bounds(TextBlock.of(pa.array([text])))
    expected = [len(piece) for piece, _ in library.pre_tokenizer.pre_tokenize_str(text)]
    assert (bounds[1:] - bounds[:-1]).tolist() == expected


@pytest.mark.parametrize("memory", [0, 1 << 20])
def test_piece_cache_does_not_affect_token_ids(
    vocabulary, library, monkeypatch, memory
):
    monkeypatch.setattr(pieces, "_MEMORY_BYTES", memory)
    encoder = pieces.PieceEncoder(vocabulary.encode_words, vocabulary.specials)
    for text in random_strings(TEXT_FRAGMENTS, 100, 20):
        assert encoder(pa.array([text])).to_pylist() == [library.encode(text).ids]


def test_decoding_truncated_characters_and_unknown_ids_matches_library(
    spark, vocabulary, library
):
    emoji_ids = library.encode("😀").ids
    sequences = [emoji_ids[:-1], emoji_ids[1:] + [64], [50256, 99_999, 64], [], None]
    tokens_df = spark.createDataFrame(
        enumerate(sequences), "doc_id long, token_ids array<int>"
    )
    actual = collect_by_id(bpe.decode(tokens_df, vocabulary))
    for doc_id, ids in enumerate(sequences):
        assert actual[doc_id].decoded == library.decode(
            ids or [], skip_special_tokens=False
        )


def test_dataframe_encode_decode_round_trip(spark, vocabulary, library):
    texts = [*EDGE_CASE_TEXTS, "long text " * 300_000]
    docs_df = with_conflicting_columns(
        make_documents(spark, texts), "n_tokens", "decoded"
    )
    actual = collect_by_id(bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary))
    for doc_id, text in enumerate(texts):
        row = actual[doc_id]
        assert (row.decoded, row.n_tokens, row["_result"]) == (
            text or "",
            len(row.token_ids),
            "mine",
        )
    assert bpe.round_trip(make_documents(spark, []), vocabulary).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_query_digests_match_library(spark, test_data, library):
    folder = str(test_data / "sf0.001")
    result_df = queries.bpe_round_trip(spark, folder)
    assert physical_plan(result_df).count("ArrowEvalPython") == 1
    assert "Exchange" not in physical_plan(result_df)
    actual = collect_by_id(result_df)
    for doc in stored(folder, "documents"):
        ids = library.encode(doc["text"], add_special_tokens=False).ids
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        digests = sha256(packed).hexdigest(), sha256(doc["text"].encode()).hexdigest()
        assert actual[doc["doc_id"]][1:] == (len(ids), *digests)
