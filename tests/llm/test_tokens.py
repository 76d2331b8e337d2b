import hashlib
from pathlib import Path

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from dealtally.llm import bpe, queries
from dealtally.llm.feistel import Permutation
from dealtally.llm.token_shards import TokenShards, write_token_shards
from dealtally.runtime import session_settings
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    prose,
    table,
)
from tests.support import assert_same_rows, collect_tuples

PUBLISHED_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def plain_encode(encoding):
    ranks = {
        encoding.decode_single_token_bytes(rank): rank
        for rank in range(encoding.n_vocab)
    }
    options = {
        "pat_str": PUBLISHED_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("plain", **options).encode_ordinary


@pytest.fixture(scope="module")
def tokenizer(spark, encoding):
    return bpe.BroadcastTokenizer(spark, encoding)


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def test_round_trip_query_matches_tiktoken(spark, corpus, plain_encode):
    expected = [
        (
            row["doc_id"],
            len(ids),
            sha256(" ".join(map(str, ids)).encode()),
            sha256(text.encode()),
        )
        for row in support.read_rows(corpus, "documents")
        for text, ids in [(row["text"], plain_encode(row["text"]))]
    ]
    assert_same_rows(queries.bpe_round_trip(spark, corpus), expected)


@settings(deadline=None, max_examples=500, database=None)
@given(
    st.text("as'l1 \n\t\u00a0\u3000\x1c\x85.。漢é😀_", max_size=40), st.integers(1, 5)
)
def test_splitting_at_token_boundaries_preserves_tokens(
    encoding, plain_encode, text, chunk_chars
):
    chunks = list(bpe.split_at_token_boundaries(text, chunk_chars))
    matches = [
        match for chunk in chunks for match in regex.findall(bpe.SPLIT_PATTERN, chunk)
    ]
    assert matches == regex.findall(PUBLISHED_PATTERN, text)
    assert sum(map(encoding.encode_ordinary, chunks), []) == plain_encode(text)


def test_edge_case_and_very_long_texts_round_trip(spark, encoding, plain_encode):
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        prose(1, 100_000),
        "漢字。" * 30_000,
        "a" * 200_000,
    ]
    encoded_df = bpe.encode_texts(documents(spark, texts), encoding)
    rows = collect_by_doc_id(bpe.decode_tokens(encoded_df, encoding))
    for doc_id, text in enumerate(texts):
        assert rows[doc_id].token_ids == plain_encode(text or "")
        assert rows[doc_id].decoded == (text or "").encode()


@settings(deadline=None, max_examples=500, database=None)
@given(
    st.lists(st.text("as'  \n\u00a0\u3000\x1c.é£", max_size=12), min_size=1, max_size=6)
)
def test_word_deduplication_preserves_tokens(tokenizer, plain_encode, texts):
    encoded = tokenizer.encode([text.encode() for text in texts])
    assert encoded.to_pylist() == list(map(plain_encode, texts))


def test_handles_whitespace_beyond_backtracking_limit_and_invalid_utf8(tokenizer):
    long_whitespace = b"a" + b" \n" * 750_000 + b" b"
    decoded = tokenizer.decode(tokenizer.encode([long_whitespace, b"a \xff b"]))
    assert decoded.to_pylist() == [long_whitespace, "a \ufffd b".encode()]


def test_decoding_partial_character_returns_raw_bytes(spark, encoding):
    first_token, *_ = encoding.encode_ordinary("😀")
    df = table(
        spark,
        [(0, [first_token]), (1, None), (2, [])],
        "doc_id long, token_ids array<int>",
    )
    decoded = dict(collect_tuples(bpe.decode_tokens(df, encoding), "doc_id", "decoded"))
    assert 0 < len(decoded[0]) < 4 and "😀".encode().startswith(decoded[0])
    assert decoded[1] == decoded[2] == b""


def test_encoding_preserves_extra_columns_and_handles_empty_input(spark, encoding):
    def round_trip(df):
        return bpe.encode_and_decode(df, encoding)

    rows = [(None, "one"), (1, "two"), (1, "two")]
    support.assert_columns_pass_through(round_trip, table(spark, rows), "token_ids")
    assert round_trip(documents(spark, [])).collect() == []


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective(size):
    permutation = Permutation(size, "key")
    slots = permutation.forward(np.arange(size))
    assert sorted(slots) == list(range(size))
    assert permutation.inverse(slots).tolist() == list(range(size))


def test_permutation_is_pseudorandom_across_keys_and_sizes():
    indices = np.arange(5000)
    left, right = (Permutation(5000, key).forward(indices) for key in ("one", "other"))
    assert (
        np.abs(np.corrcoef([indices, left, right, np.roll(left, 1)]) - np.eye(4)).max()
        < 0.05
    )
    large_perm = Permutation(10**15 + 7, "key")
    assert large_perm.inverse(large_perm.forward(indices)).tolist() == indices.tolist()
    assert large_perm.forward(indices).mean() == pytest.approx(
        large_perm.size / 2, rel=0.05
    )


def read_tokens_in_training_order(shards, *bounds):
    return np.concatenate([tokens for _, tokens in shards.read(*bounds, batch_size=3)])


def test_shards_contain_each_token_once_regardless_of_partitioning(
    spark, encoding, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 3000),
        *(prose(seed, seed) for seed in range(60)),
    ]
    rows = [*enumerate(texts), (500, "twice"), (500, "twice"), (None, "no id")]
    options = {"key": "k", "sequence_tokens": 50, "shard_sequences": 40, "passes": 3}
    write_token_shards(
        table(spark, rows[::-1]), encoding, str(tmp_path / "a b"), **options
    )
    shards = TokenShards.open(str(tmp_path / "a b"))

    tokens = [
        [*encoding.encode_ordinary(text or ""), shards.separator] for _, text in rows
    ]
    stream = sum(tokens, [])
    shuffled = read_tokens_in_training_order(shards)
    restored = shuffled[
        shards.permutation.forward(np.arange(shards.sequence_count))
    ].ravel()
    assert restored.tolist() == stream + [shards.separator] * (-len(stream) % 50)
    assert shuffled.ravel().tolist() != restored.tolist()
    assert (read_tokens_in_training_order(shards, 37, 125) == shuffled[37:125]).all()

    index = collect_tuples(
        spark.read.parquet(f"{shards.uri}/documents").orderBy("first_token")
    )
    assert [doc_id for doc_id, _, _ in index] == [doc_id for doc_id, _ in rows]
    assert [stream[offset : offset + count] for _, offset, count in index] == tokens

    clashing_df = support.with_clashing_columns(
        table(spark, rows), "slot", "shard"
    ).repartition(5)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        write_token_shards(
            clashing_df, encoding, str(tmp_path / "b"), **options | {"passes": 1}
        )
    paths_a, paths_b = (
        sorted(Path(tmp_path, name).glob("*shard*")) for name in ("a b", "b")
    )
    assert [p.stat().st_size for p in paths_a[:-1]] == [40 * 50 * 2] * (
        shards.shard_count - 1
    )
    assert [p.read_bytes() for p in paths_a] == [p.read_bytes() for p in paths_b]


def test_empty_input_writes_no_shards_and_non_empty_dir_is_rejected(
    spark, encoding, tmp_path
):
    shards = write_token_shards(documents(spark, []), encoding, str(tmp_path), "k")
    assert list(TokenShards.open(str(tmp_path)).read()) == []
    assert shards.sequences(spark).collect() == []
    with pytest.raises(ValueError, match="not empty"):
        write_token_shards(documents(spark, ["text"]), encoding, str(tmp_path), "k")


def test_shard_query_lists_every_sequence(spark, corpus, plain_encode):
    rows = sorted(support.read_rows(corpus, "documents"), key=lambda row: row["doc_id"])
    stream = [token for row in rows for token in [*plain_encode(row["text"]), 50256]]
    sequences = np.array(stream + [50256] * (-len(stream) % 2048), "<u2").reshape(
        -1, 2048
    )
    result = queries.training_order_shards(spark, corpus).orderBy("sequence").collect()
    assert [row.tokens_sha256 for row in result] == [
        sha256(row.tobytes()) for row in sequences
    ]
    assert sorted(row.slot for row in result) == list(range(len(sequences)))
