"""Tests for byte-level BPE, Elias-Fano encoding and token files. Token IDs must match the reference libraries."""

from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from pricebook.llm import byte_bpe
from pricebook.llm.byte_bpe import decode_ids, encode_texts, read_ranks, serialise_model
from pricebook.llm.chunks import ChunkEncoder
from pricebook.llm.elias_fano import EliasFano
from pricebook.llm.queries import RANKS_FILE, TOKENIZER_FILE, vocabulary_path
from pricebook.llm.token_files import read_token_files, write_token_files
from pricebook.llm.tokenizer import FileTokenizer
from tests.llm.brute_force import rank_encoding
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, by_id, documents, make_prose
from tests.support.tables import assert_same_rows, make_dataframe, collect_rows

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　'.,!<>|-1²aAsé日",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]
TEXTS = strategies.lists(
    strategies.lists(strategies.sampled_from(FRAGMENTS)).map("".join), min_size=1
)
thorough_settings = settings(
    database=None, derandomize=True, deadline=None, max_examples=500
)


def encoded(encoder, texts):
    ids, offsets = encoder.encode([text.encode() for text in texts])
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@pytest.fixture(scope="module", params=[RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def by_ranks(request):
    path = vocabulary_path(request.param)
    return ChunkEncoder(
        byte_bpe._Codec(serialise_model(read_ranks(path))).encode_chunks
    ), rank_encoding(path)


@pytest.fixture(scope="module")
def by_file():
    tokenizer_json = Path(vocabulary_path(TOKENIZER_FILE)).read_text(encoding="utf-8")
    return FileTokenizer(tokenizer_json).new_encoder(), Tokenizer.from_str(
        tokenizer_json
    )


@thorough_settings
@given(TEXTS)
def test_serialised_model_merges_by_rank(by_ranks, texts):
    encoder, reference = by_ranks
    assert encoded(encoder, texts) == list(map(reference.encode_ordinary, texts))


@thorough_settings
@given(TEXTS)
def test_chunked_encoding_matches_full_text_encoding(by_file, texts):
    encoder, reference = by_file
    assert encoded(encoder, texts) == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_encode_decode_round_trip(spark):
    path = vocabulary_path(RANKS_FILE)
    model = serialise_model(read_ranks(path))
    reference = rank_encoding(path)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, LONG_TEXT]),
        (1, "again"),
        (1, "again"),
        (None, "no id"),
    ]
    expected = [
        {
            "doc_id": doc_id,
            "token_ids": reference.encode_ordinary(text or ""),
            "decoded": (text or "").encode(),
        }
        for doc_id, text in rows
    ]
    assert_same_rows(
        encode_texts(documents(spark, rows), model, round_trip=True), expected
    )

    token_id_lists = [
        reference.encode_ordinary("né"),
        [],
        None,
        [1, None],
        [-1],
        [reference.n_vocab],
    ]
    decoded_df = decode_ids(
        make_dataframe(
            spark, list(enumerate(token_id_lists)), "doc_id long, token_ids array<int>"
        ),
        model,
    )
    assert by_id(decoded_df, "decoded") == dict(
        enumerate(["né".encode(), b"", None, None, None, None])
    )


@thorough_settings
@given(
    strategies.lists(strategies.integers(0, 10**9), min_size=1),
    strategies.integers(1, 200),
    strategies.data(),
)
def test_elias_fano_select_returns_requested_slice(gaps, repeats, data):
    values = list(accumulate(gaps * repeats))
    start = data.draw(strategies.integers(0, len(values) - 1))
    end = data.draw(strategies.integers(start + 1, len(values)))
    assert (
        EliasFano.from_bytes(EliasFano.encode(values).to_bytes())
        .select(start, end)
        .tolist()
        == values[start:end]
    )


def test_elias_fano_overhead_is_about_two_bits_per_offset():
    offsets = np.cumsum(np.random.default_rng(1).integers(1, 2048, 10_000))
    assert 8 * len(EliasFano.encode(offsets).to_bytes()) / len(offsets) < 10 + 2.2


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_token_files_contain_all_documents_in_order(spark, tmp_path, name):
    rows = [
        (None, "no id"),
        *enumerate(
            [*EDGE_CASE_TEXTS, LONG_TEXT, *(make_prose(n, n) for n in range(50))], -3
        ),
    ]
    rows += [(99, "twice")] * 2
    reference = Tokenizer.from_file(vocabulary_path(name))
    output_dir = f"{tmp_path}/token [files]"
    write_token_files(
        documents(spark, rows[::-1]), output_dir, vocabulary_path(name), end_id=70_000
    )

    ids = [
        [*reference.encode(text or "", add_special_tokens=False).ids, 70_000]
        for _, text in rows
    ]
    expected = [
        {
            "doc_id": doc_id,
            "start": start,
            "n_tokens": len(token_ids),
            "ids": np.array(token_ids, "<u4").tobytes(),
        }
        for (doc_id, _), token_ids, start in zip(
            rows, ids, accumulate(map(len, ids), initial=0)
        )
    ]
    assert_same_rows(read_token_files(spark, output_dir), expected)
    assert_same_rows(
        read_token_files(spark, output_dir, range(-2, 30, 7)), expected[2:34:7]
    )


def test_empty_input_writes_token_files_with_no_documents(spark, tmp_path):
    write_token_files(
        documents(spark, {}), str(tmp_path), vocabulary_path(TOKENIZER_FILE)
    )
    assert collect_rows(read_token_files(spark, str(tmp_path))) == []
