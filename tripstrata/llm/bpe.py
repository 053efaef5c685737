"""Byte-level BPE: encode a corpus by applying a vocabulary's merges, and decode token ids.

Words repeat within a corpus, so merges are applied to distinct words rather than every occurrence.
Spark finds the frequent words across the corpus and encodes each once on the executors. Documents
are then encoded by lookup in that lexicon; missing words are encoded per batch. Neither document
text nor tokens are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.llm.batches import RaggedArray, batch_udf
from tripstrata.llm.vocabulary import Vocabulary
from tripstrata.llm.word_counts import split_into_words, get_frequent_words

# The GPT-2 pre-tokenization pattern. Merges never cross a match boundary, and matches never cross
# a word boundary as defined by `split_into_words`.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16, the version tiktoken uses. tiktoken treats them as
# symbols, and so does this module: token ids must not depend on the installed `regex` version.
_POST_UNICODE_16_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_POST_UNICODE_16_REGEX = regex.compile(
    "["
    + regex.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _POST_UNICODE_16_RANGES
    )
    + "]"
)
_SPLIT_REGEX = regex.compile(SPLIT_PATTERN)

# Maximum number of pre-encoded words sent to every task (about 10 MB). Does not affect results.
MAX_LEXICON_WORDS = 250_000


def with_token_ids(
    documents: DataFrame,
    vocabulary: Vocabulary,
    max_lexicon_words: int = MAX_LEXICON_WORDS,
) -> DataFrame:
    """Add a `token_ids` column encoding each row's full text, with no special-token handling.

    Null and empty texts have no tokens. Merges of equal rank are applied leftmost first.
    Duplicate rows are preserved.
    """
    (lexicon,) = _build_lexicons(documents, [vocabulary], max_lexicon_words)
    token_ids = batch_udf(documents.sparkSession, lexicon.encode, "array<int>")("text")
    return documents.withColumn("token_ids", token_ids)


def with_token_counts(
    documents: DataFrame,
    vocabularies: Sequence[Vocabulary],
    max_lexicon_words: int = MAX_LEXICON_WORDS,
) -> DataFrame:
    """Add `token_counts`, mapping each vocabulary name to the number of ids from `with_token_ids`.

    Texts are split into words once for all vocabularies; per-document ids are never materialized.
    """
    names = [vocabulary.name for vocabulary in vocabularies]
    if not names or len(set(names)) < len(names):
        raise ValueError("give one or more vocabularies of different names")
    lexicons = _build_lexicons(documents, vocabularies, max_lexicon_words)

    def count_tokens(texts: pa.Array) -> pa.ListArray:
        words, text_offsets = split_into_words(texts)
        dict_array = words.dictionary_encode()
        counts = np.empty((len(texts), len(lexicons)), np.int64)
        for i, lexicon in enumerate(lexicons):
            lengths = (
                lexicon.ids_of(dict_array.dictionary)
                .value_lengths()
                .take(dict_array.indices)
            )
            counts[:, i] = RaggedArray(lengths.to_numpy(), text_offsets).reduce()
        return RaggedArray.of_lengths(
            counts.ravel(), np.full(len(texts), len(lexicons))
        ).to_lists()

    token_counts = batch_udf(documents.sparkSession, count_tokens, "array<long>")(
        "text"
    )
    return documents.withColumn(
        "token_counts", F.map_from_arrays(F.lit(names), token_counts)
    )


def with_decoded_bytes(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column. A null list yields no bytes.

    The output is binary because a list may end mid-character. Unknown ids raise an error.
    """
    decoded = batch_udf(df.sparkSession, vocabulary.decode, "binary")("token_ids")
    return df.withColumn("decoded", decoded)


def with_round_trip(
    documents: DataFrame,
    vocabulary: Vocabulary,
    max_lexicon_words: int = MAX_LEXICON_WORDS,
) -> DataFrame:
    """Combine `with_token_ids` and `with_decoded_bytes` to use one Python worker per task.

    Adds an `encoding` struct with `token_ids`, `decoded` and `packed_ids` (the ids as little-endian
    unsigned 32-bit integers).
    """
    (lexicon,) = _build_lexicons(documents, [vocabulary], max_lexicon_words)

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        token_ids = lexicon.encode(texts)
        ragged_ids = RaggedArray.of_lists(token_ids)
        packed = ragged_ids.holding(ragged_ids.values.astype("<u4")).to_binary()
        columns = {
            "token_ids": token_ids,
            "decoded": vocabulary.decode(token_ids),
            "packed_ids": packed,
        }
        return pa.record_batch(columns).to_struct_array()

    return_type = "token_ids array<int>, decoded binary, packed_ids binary"
    encoding = batch_udf(documents.sparkSession, encode_and_decode, return_type)("text")
    return documents.withColumn("encoding", encoding)


def encode_words(words: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Return the token ids of each word, encoding all distinct pre-tokens in one batch."""
    pretokens, offsets = [], [0]
    for word in words.to_numpy(zero_copy_only=False):
        pretokens += pretokenize(word.decode("utf-8", "surrogateescape"))
        offsets.append(len(pretokens))
    pretoken_bytes = [
        pretoken.encode("utf-8", "surrogateescape") for pretoken in pretokens
    ]
    dict_array = pa.array(pretoken_bytes, pa.binary()).dictionary_encode()
    ids = vocabulary.encode(dict_array.dictionary).take(dict_array.indices.to_numpy())
    return RaggedArray(ids.values, ids.offsets[offsets]).to_lists()


def pretokenize(text: str) -> list[str]:
    """Split text into `SPLIT_PATTERN` matches, using the Unicode 16 letter and number classes."""
    if text.isascii() or not _POST_UNICODE_16_REGEX.search(text):
        return _SPLIT_REGEX.findall(text)
    return [
        text[slice(*match.span())]
        for match in _SPLIT_REGEX.finditer(_POST_UNICODE_16_REGEX.sub("?", text))
    ]


@dataclass(frozen=True)
class _Lexicon:
    """Precomputed token `ids` for a corpus's frequent `words` in one vocabulary."""

    vocabulary: Vocabulary
    words: pa.BinaryArray
    ids: pa.ListArray

    def ids_of(self, words: pa.BinaryArray) -> pa.ListArray:
        """Look up the token ids of each word, encoding any that are missing from the lexicon."""
        indices = pc.index_in(words, self.words).fill_null(-1).to_numpy().copy()
        missing = np.flatnonzero(indices < 0)
        indices[missing] = len(self.words) + np.arange(len(missing))
        new_ids = encode_words(words.take(missing), self.vocabulary)
        return pa.concat_arrays([self.ids, new_ids]).take(indices)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        words, text_offsets = split_into_words(texts)
        dict_array = words.dictionary_encode()
        ids = RaggedArray.of_lists(
            self.ids_of(dict_array.dictionary).take(dict_array.indices)
        )
        return RaggedArray(ids.values, ids.offsets[text_offsets]).to_lists()


def _build_lexicons(
    documents: DataFrame, vocabularies: Sequence[Vocabulary], max_lexicon_words: int
) -> list[_Lexicon]:
    """Find the corpus's frequent words once and encode them per vocabulary on the executors."""
    spark = documents.sparkSession
    token_id_cols = (
        batch_udf(spark, partial(encode_words, vocabulary=vocabulary), "array<int>")(
            "word"
        )
        for vocabulary in vocabularies
    )
    frequent_words = get_frequent_words(documents, max_lexicon_words, least_per_batch=2)
    repartitioned = frequent_words.repartition(spark.sparkContext.defaultParallelism)
    encoded = repartitioned.withColumns(
        {f"ids_{i}": ids for i, ids in enumerate(token_id_cols)}
    )
    words, *all_ids = (column.combine_chunks() for column in encoded.toArrow().columns)
    return [
        _Lexicon(
            vocabulary, words.cast(pa.binary()), RaggedArray.of_lists(ids).to_lists()
        )
        for vocabulary, ids in zip(vocabularies, all_ids)
    ]
