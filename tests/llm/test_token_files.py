import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from roomair.llm.corpus import read_table, resolve_tokenizer_path
from roomair.llm.elias_fano import EliasFano
from roomair.llm.queries import TOKENIZER_FILE, token_file_index
from roomair.llm.token_files import (
    TextEncoder,
    TokenFile,
    read_token_files,
    write_token_files,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    random_text,
    table,
    sorted_rows,
    with_edge_case_rows,
)


def load(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def tokenizer():
    return load(TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return TextEncoder(tokenizer.to_str())


@given(
    st.lists(st.integers(0, 2**64 - 1), max_size=200)
    | st.lists(st.integers(0, 50), max_size=200)
)
def test_elias_fano_round_trip_supports_random_access(values):
    values.sort()
    restored = EliasFano.from_bytes(
        EliasFano.encode(np.array(values, np.uint64)).to_bytes()
    )
    assert restored.select(np.arange(len(values))[::-1]).tolist() == values[::-1]
    with pytest.raises(IndexError):
        restored.select([len(values)])


def test_elias_fano_bits_per_offset_are_near_log2_of_mean_gap():
    offsets = np.random.default_rng(0).integers(1, 2048, 10_000).cumsum()
    assert (
        8 * len(EliasFano.encode(offsets).to_bytes()) / len(offsets)
        < np.log2(1024) + 3.6
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.text("as '\n\t1.\u00a0\u2003\u3000\u0085\u1680\x1c«é"),
        min_size=1,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        encode_text(tokenizer, text) for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("a. \n", max_size=6), min_size=1))
@example(["a  ", "a"])
def test_encoder_matches_tokenizer_with_whitespace_merges(texts):
    # In byte-level vocabularies Ġ stands for a space and Ċ for a line feed.
    merges = list(product("ĠĊa.", repeat=2))
    tokens = [*sorted(pre_tokenizers.ByteLevel.alphabet()), *map("".join, merges)]
    tokenizer = Tokenizer(
        models.BPE({token: token_id for token_id, token in enumerate(tokens)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    ids = TextEncoder(tokenizer.to_str()).encode(pa.array(texts))
    assert ids.to_pylist() == [encode_text(tokenizer, text) for text in texts]


def test_normalising_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = load("word_bpe_49k.json")
    texts = EDGE_CASE_TEXTS[1:]
    ids = TextEncoder(tokenizer.to_str()).encode(pa.array(texts))
    assert ids.to_pylist() == [encode_text(tokenizer, text) for text in texts]


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_token_files_round_trip_all_rows_in_id_order(
    spark, tmp_path, tokenizer, end_id
):
    boundary_rows = [(-(2**63), "least"), (2**63 - 1, "greatest")]
    rows = (
        with_edge_case_rows(
            [*(random_text(n, 7 * n) for n in range(40)), random_text(99, 50_000)]
        )
        + boundary_rows
    )
    output_dir = str(tmp_path / "tokens")
    manifest = write_token_files(
        table(spark, rows),
        output_dir,
        resolve_tokenizer_path(TOKENIZER_FILE),
        end_id,
        4000,
    )

    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    assert sorted_rows((row.doc_id, row.token_ids) for row in actual) == sorted_rows(
        (doc_id, [*encode_text(tokenizer, text), end_id]) for doc_id, text in rows
    )
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in actual] == list(
        accumulate((len(row.token_ids) for row in actual[:-1]), initial=0)
    )

    file_names = sorted(path.name for path in (tmp_path / "tokens").glob("*.tokens"))
    assert len(file_names) > 5
    assert [entry.file for entry in manifest.orderBy("start").collect()] == file_names
    rows_in_range = [row for row in actual if row.doc_id in range(-7, 31)]
    assert (
        read_token_files(spark, output_dir, (-7, 30)).orderBy("start").collect()
        == rows_in_range
    )


def test_start_offsets_are_contiguous_across_partitions(spark, test_data, tokenizer):
    rows = (
        read_table(spark, test_data / "sf0.001", "documents")
        .orderBy("doc_id")
        .collect()
    )
    encoded = [np.array([*encode_text(tokenizer, row.text), 2], "<u4") for row in rows]
    starts = accumulate(map(len, encoded[:-1]), initial=0)
    expected = [
        (row.doc_id, start, len(ids), zlib.crc32(ids))
        for row, start, ids in zip(rows, starts, encoded, strict=True)
    ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        assert sorted_rows(
            token_file_index(spark, test_data / "sf0.001")
        ) == sorted_rows(expected)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_empty_table_output_is_readable_and_not_overwritten(spark, tmp_path):
    args = (
        table(spark, []),
        str(tmp_path / "tokens"),
        resolve_tokenizer_path(TOKENIZER_FILE),
        2,
    )
    assert write_token_files(*args).collect() == []
    assert read_token_files(spark, args[1]).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(*args)


def test_rejects_truncated_file():
    stream = pa.BufferOutputStream()
    TokenFile.write(
        stream, pa.array([5, 9]), np.arange(7, dtype="<u2"), np.array([0, 3, 7])
    )
    content = stream.getvalue()
    assert TokenFile(pa.BufferReader(content)).read(range(1, 2))[1].to_pylist() == [
        [3, 4, 5, 6]
    ]
    with pytest.raises(ValueError, match="complete"):
        TokenFile(pa.BufferReader(content[:-1]))
