"""Check token files against the `tokenizers` library, and range coder round trips and corruption detection."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shiftledger.llm.queries import get_tokenizer_path
from shiftledger.llm.range_coder import (
    MAX_BLOCK_IDS,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from shiftledger.llm.token_files import (
    read_token_digests,
    read_token_ids,
    write_token_files,
)
from shiftledger.llm.tokenizing import WordEncoder, encoder_for
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    make_edge_case_rows,
    prose,
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(get_tokenizer_path()))


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=40)
@given(st.lists(st.integers(0, 5) | st.integers(0, 200_000), min_size=1, max_size=700))
def test_round_trips_arbitrary_ids(ids):
    assert decode_block(encode_block(np.array(ids, np.uint32))).tolist() == ids


@pytest.mark.parametrize("kind", ["constant", "distinct", "one surprise"])
def test_round_trips_full_blocks_with_extreme_distributions(kind):
    ids = np.arange(MAX_BLOCK_IDS) if kind == "distinct" else np.full(MAX_BLOCK_IDS, 7)
    if kind == "one surprise":
        ids[250::50_176] = 49_407
    assert np.array_equal(decode_block(encode_block(ids)), ids)


def test_symbol_frequencies_adapt_until_end_of_block():
    lanes = np.random.default_rng(0).integers(0, 64, (200, 256))
    lanes[:, 150:] = 64
    blocks = [
        encode_block(lanes.ravel(), update_interval)
        for update_interval in (256, 64, 5, 1)
    ]
    assert all(np.array_equal(decode_block(block), lanes.ravel()) for block in blocks)
    assert len(blocks[0]) > 1.2 * len(blocks[1]) > 1.2 * len(blocks[2])


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(0)
    uniform = rng.integers(0, 16, (60_000, 3))
    skewed = np.where(rng.random(uniform.shape) < 0.9, 0, uniform)
    first_order = np.column_stack(
        [uniform[:, 0], uniform[:, 0] + 16, uniform[:, 0] + 32]
    )
    second_order = np.column_stack(
        [uniform[:, 0], uniform[:, 1] + 16, (uniform[:, 0] ^ uniform[:, 1]) + 32]
    )

    def bits_per_token(ids):
        return 8 * len(encode_block(ids.ravel())) / ids.size

    # The entropies are 4, 0.82, 1.33 and 2.67 bits. With a context model one order lower, the last two are 5.6 and 4.
    assert bits_per_token(uniform) < 4.4
    assert bits_per_token(skewed) < 1.2
    assert bits_per_token(first_order) < 1.7
    assert bits_per_token(second_order) < 3.2


def test_detects_corrupt_blocks():
    block = encode_block(np.arange(1000) % 37)
    # Simulate corruption by flipping one bit in each section of the block, and by truncating it.
    bit_flipped_blocks = [
        block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]
        for offset in (0, 5, 9, 18, 60)
    ]
    for corrupt_block in (*bit_flipped_blocks, block[:-4], b""):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)


_EDGE_CASE_FRAGMENTS = [
    *"aZÉßÿµªİΣ'sl.,!#<|>1 \t\n\x0b\x1c\u00a0\u0301😀",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(_EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_cached_word_encoding_matches_full_text_tokenization(library, texts):
    encoder = encoder_for(get_tokenizer_path().read_text(encoding="utf-8"))
    assert isinstance(encoder, WordEncoder)
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        reference_token_ids(library, t) for t in texts
    ]


def test_full_cache_does_not_change_token_ids(library, monkeypatch):
    monkeypatch.setattr("shiftledger.llm.tokenizing.MAX_REMEMBERED_PIECES", 100)
    encoder = WordEncoder(get_tokenizer_path().read_text(encoding="utf-8"))
    char_range_text = " ".join(
        f"{chr(code_point)}x{chr(code_point)}," for code_point in range(32, 400)
    )
    for text in [*map(prose, range(5)), char_range_text]:
        assert encoder.encode(pa.array([text])).to_pylist() == [
            reference_token_ids(library, text)
        ]


def test_writes_all_documents_in_id_order(shuffling, library, output):
    rows = [(i, prose(i)) for i in range(40, 0, -1)] + make_edge_case_rows()
    write_token_files(
        create_documents_df(shuffling, rows),
        str(output),
        get_tokenizer_path(),
        1,
        block_ids=20_000,
    )

    stored_rows = sorted(
        read_token_ids(shuffling, str(output)).collect(), key=lambda row: row.start
    )
    expected = Counter(
        (doc_id, *reference_token_ids(library, text), 1) for doc_id, text in rows
    )
    assert Counter((row.doc_id, *row.ids) for row in stored_rows) == expected
    sort_keys = [(row.doc_id is None, row.doc_id or 0) for row in stored_rows]
    assert sort_keys == sorted(sort_keys)
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([len(row.ids) for row in stored_rows[:-1]]),
    ]
    assert to_multiset(read_token_digests(shuffling, str(output))) == Counter(
        (row.doc_id, row.start, len(row.ids), zlib.crc32(np.array(row.ids, "<u4")))
        for row in stored_rows
    )


def test_supports_custom_tokenizer_and_input_order(spark, output):
    tokenizer_path = get_tokenizer_path().with_name("byte_bpe_50k.json")
    rows = [(3, "Two  spaces\n"), (1, None), (2, prose(2))]
    write_token_files(
        create_documents_df(spark, rows),
        str(output),
        tokenizer_path,
        50_256,
        sort_by_id=False,
    )
    stored_rows = (
        read_token_ids(spark, str(output))
        .orderBy("start")
        .select("doc_id", "ids")
        .collect()
    )
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    assert stored_rows == [
        (doc_id, [*reference_token_ids(tokenizer, text), 50_256])
        for doc_id, text in rows
    ]


def test_empty_and_missing_files(spark, output):
    with pytest.raises(FileNotFoundError):
        read_token_ids(spark, str(output))
    write_token_files(
        create_documents_df(spark, []), str(output), get_tokenizer_path(), 1
    )
    assert read_token_digests(spark, str(output)).collect() == []
