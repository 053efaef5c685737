import hashlib
import struct

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.corpus import assert_conflicting_columns_preserved, read_rows
from tripstrata.llm import bpe
from tripstrata.llm.queries import VOCABULARY, token_round_trip
from tripstrata.llm.word_counts import split_into_words

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.read(VOCABULARY)


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return make_tiktoken_encoder(vocabulary)


def make_tiktoken_encoder(vocabulary):
    return tiktoken.Encoding(
        vocabulary.name,
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks={
            token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())
        },
        special_tokens={},
    ).encode_ordinary


def encode(text, vocabulary):
    words, _ = split_into_words(pa.array([text]))
    return bpe.encode_words(words, vocabulary).flatten().to_pylist()


@settings(deadline=None, max_examples=500)
@given(text=st.text(" \t\n\r\x1c\x85\xa0  　'stlreaAé9².!🙂語<|>"))
def test_token_ids_match_tiktoken_on_edge_case_characters(
    vocabulary, expected_ids, text
):
    assert encode(text, vocabulary) == expected_ids(text)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.text("ab", min_size=2, max_size=4), unique=True),
    st.text("ab ", max_size=40),
)
def test_matches_tiktoken_when_merges_create_lower_rank_pairs(tokens, text):
    ranks = SINGLE_BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    vocabulary = bpe.Vocabulary.of("shuffled", ranks)
    assert encode(text, vocabulary) == make_tiktoken_encoder(vocabulary)(text)


@pytest.mark.parametrize("kind, member", [(r"\p{L}", "a"), (r"\p{N}", "1")])
def test_unicode_letter_and_number_classes_match_tiktoken(kind, member):
    characters = [chr(code) for code in range(0x40000) if not 0xD800 <= code < 0xE000]
    matcher = tiktoken.Encoding(
        kind, pat_str=kind, mergeable_ranks=SINGLE_BYTE_RANKS, special_tokens={}
    )
    expected = set(matcher.decode(matcher.encode_ordinary("".join(characters))))
    actual = {
        char for char in characters if bpe.pretokenize(member + char) == [member + char]
    }
    assert actual == expected


def test_round_trip_on_sample_data(spark, medium_data, expected_ids):
    def summarize(text):
        ids = expected_ids(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    result_df = token_round_trip(spark, medium_data)
    rows = read_rows(medium_data).items()
    assert_rows_equal(
        result_df, [(doc_id, *summarize(row["text"] or "")) for doc_id, row in rows]
    )
    assert get_physical_plan(result_df).count("<lambda>(text") == 1


@pytest.mark.parametrize("lexicon_words", [0, 1000])
def test_edge_case_rows_round_trip_with_any_lexicon_size(
    odd_documents, vocabulary, expected_ids, lexicon_words
):
    encoded_df = bpe.with_token_ids(odd_documents, vocabulary, lexicon_words)
    rows = bpe.with_decoded_bytes(encoded_df, vocabulary).collect()
    assert len(rows) == odd_documents.count()
    for row in rows:
        assert row.token_ids == expected_ids(row.text or "")
        assert row.decoded == (row.text or "").encode()
    assert_conflicting_columns_preserved(rows)


def test_counts_tokens_for_multiple_vocabularies(
    odd_documents, vocabulary, expected_ids
):
    vocabularies = [vocabulary, bpe.Vocabulary.of("bytes", SINGLE_BYTE_RANKS)]
    rows = bpe.with_token_counts(odd_documents, vocabularies).collect()
    assert len(rows) == odd_documents.count()
    for row in rows:
        text = row.text or ""
        expected = {VOCABULARY: len(expected_ids(text)), "bytes": len(text.encode())}
        assert row.token_counts == expected
    assert_conflicting_columns_preserved(rows)


def test_empty_input_returns_no_rows(no_documents, vocabulary):
    assert bpe.with_token_ids(no_documents, vocabulary).collect() == []


def test_decodes_partial_utf8_and_empty_input_but_rejects_unknown_ids(spark):
    vocabulary = bpe.Vocabulary.of("gapped", SINGLE_BYTE_RANKS | {b"ab": 300})

    def decode(*id_lists):
        df = spark.createDataFrame([(ids,) for ids in id_lists], "token_ids array<int>")
        return [row.decoded for row in bpe.with_decoded_bytes(df, vocabulary).collect()]

    assert decode([300, 0xC3], [], None) == [b"ab\xc3", b"", b""]
    with pytest.raises(Exception, match="not in the vocabulary"):
        decode([299])
