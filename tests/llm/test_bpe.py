import hashlib
import sys

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from roomair.llm import bpe
from roomair.llm.corpus import read_table, resolve_tokenizer_path
from roomair.llm.queries import RANKS_FILE, bpe_round_trip
from tests.llm.samples import random_text, table, sorted_rows, with_edge_case_rows


def make_reference_encoder(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    encoding = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern.pattern,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.from_file(resolve_tokenizer_path(RANKS_FILE))


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return make_reference_encoder(vocabulary)


@given(st.lists(st.integers(0, 299_999), max_size=60))
def test_queue_pops_buckets_in_rank_order(ranks):
    queue, popped = bpe.RankQueue(300_000), []
    queue.push(np.array(ranks, np.int64), np.arange(len(ranks)))
    while queue:
        rank, positions = queue.pop()
        popped += [(rank, position) for position in positions]
    assert popped == sorted((rank, position) for position, rank in enumerate(ranks))


@settings(deadline=None)
@given(
    st.lists(
        st.text(st.characters(exclude_categories=["Cs"])) | st.text("ae t'\n0."),
        min_size=1,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, expected_ids, texts):
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=4), unique=True, min_size=4),
    st.lists(st.text("ab", min_size=4, max_size=30), min_size=1),
)
def test_encoding_supports_ranks_out_of_merge_order(tokens, texts):
    tokens = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    shuffled_vocabulary = bpe.Vocabulary(
        {token: rank for rank, token in enumerate(tokens)}
    )
    assert shuffled_vocabulary.encode(pa.array(texts)).to_pylist() == list(
        map(make_reference_encoder(shuffled_vocabulary), texts)
    )


@pytest.mark.parametrize("kind", [r"\p{L}+", r"\p{N}+", r"\s+"])
def test_character_classes_match_tiktoken_for_all_code_points(kind):
    all_chars = "".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point <= 0xDFFF
    )
    byte_vocabulary = bpe.Vocabulary({bytes([byte]): byte for byte in range(256)}, kind)
    assert byte_vocabulary.encode(pa.array([all_chars])).to_pylist() == [
        make_reference_encoder(byte_vocabulary)(all_chars)
    ]


def test_letters_unknown_to_tiktoken_group_with_adjacent_symbols(
    vocabulary, expected_ids
):
    texts = ["\U000323b0's \u088f're", "1\U00011de0'll a\ua7ce've"]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_decode_raises_on_unknown_token_id(vocabulary):
    with pytest.raises(IndexError):
        vocabulary.decode(pa.array([[vocabulary.size]]))


def test_edge_case_rows_and_long_pre_tokens_round_trip(spark, vocabulary, expected_ids):
    rows = with_edge_case_rows(
        [
            "a" * 30_001,
            random_text(1, 6000).replace(" ", ""),
            "=" * 9999,
            random_text(2, 60_000),
        ]
    )
    result = bpe.decode(bpe.encode(table(spark, rows), vocabulary), vocabulary)
    assert sorted_rows(result) == sorted_rows(
        (doc_id, expected_ids(text or ""), (text or "").encode())
        for doc_id, text in rows
    )


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert bpe.encode_with_digests(table(spark, []), vocabulary).collect() == []


def test_digests_match_sha256_of_token_ids_and_text(spark, test_data, expected_ids):
    def compute_digests(text):
        ids = np.array(expected_ids(text), "<u4")
        return (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    rows = read_table(spark, test_data / "sf0.001", "documents").collect()
    expected = [(row.doc_id, *compute_digests(row.text)) for row in rows]
    assert sorted_rows(bpe_round_trip(spark, test_data / "sf0.001")) == sorted_rows(
        expected
    )
