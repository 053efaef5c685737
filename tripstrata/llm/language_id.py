"""Identify a text's language by finding the language dictionary that compresses it best.

Each language has a raw-content Zstandard dictionary of its most frequent words. The more of a text
the dictionary matches, the smaller the compressed output. Inference requires no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.llm.batches import RaggedArray, batch_udf
from tripstrata.session import create_literal_df

UNDETERMINED = "und"
MAX_TRAINING_DOCUMENTS = 1_000
DICTIONARY_WORDS = 4_000
MAX_LANGUAGES = 250
MIN_MARGIN = 0.02

# Lower levels greedily take the first match, which may cost more bytes than it saves.
_COMPRESSION_LEVEL = 6

# Long texts soon match their own earlier content instead of the dictionary. Compress in chunks so
# the end of a text carries as much weight as the beginning.
_CHUNK_BYTES = 2048

# Without compressible padding, Zstandard stores very short inputs raw regardless of the dictionary.
_PADDING = b" " * 64

_LETTERS_ONLY_TABLE = re.sub(rb"[^a-z\x80-\xff]", b" ", bytes(range(256)))


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with one dictionary per language, in descending document count order."""

    dictionaries: Mapping[str, bytes]

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        max_training_documents: int = MAX_TRAINING_DOCUMENTS,
        vocab_size: int = DICTIONARY_WORDS,
    ) -> LanguageIdentifier:
        """Train on the rows with non-null `doc_id`, `text` and `lang`.

        Samples up to `max_training_documents` per language by ID hash. Each dictionary holds the
        `vocab_size` words with the highest document frequency in that language's sample.
        """
        labelled = documents.select("doc_id", "lang", "text").dropna()
        ranked_languages = (
            labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang")
        )
        language_counts = dict(ranked_languages.take(MAX_LANGUAGES + 1))
        if len(language_counts) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")

        # Prefilter by hash so only about twice the sample size is sorted, even for large languages.
        lang_window = Window.partitionBy("lang")
        sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
        count_lookup = create_literal_df(
            documents.sparkSession, language_counts.items(), "lang string, size long"
        )
        sampled_ids = (
            labelled.select("doc_id", "lang")
            .join(F.broadcast(count_lookup), "lang")
            .where(sample_key * F.col("size") <= 2 * max_training_documents + 20)
            .withColumn("place", F.row_number().over(lang_window.orderBy(sample_key)))
            .where(F.col("place") <= max_training_documents)
        )
        # Scripts without spaces produce long runs of letters, so split them into word-sized tokens.
        words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}]{1,16}"), 0)
        top_words = (
            labelled.join(F.broadcast(sampled_ids), ["doc_id", "lang"], "left_semi")
            .select("lang", F.explode(F.array_distinct(words)).alias("word"))
            .groupBy("lang", "word")
            .count()
            .withColumn(
                "place",
                F.row_number().over(lang_window.orderBy(F.desc("count"), "word")),
            )
            .where(F.col("place") <= vocab_size)
        )
        # Put the most frequent words last, since the end of a dictionary is cheapest to reference.
        sorted_words = F.sort_array(
            F.collect_list(F.struct("place", "word")), asc=False
        )["word"]
        contents = dict(
            top_words.groupBy("lang").agg(F.array_join(sorted_words, " ")).collect()
        )
        return cls(
            {
                lang: f" {contents[lang]} ".encode()
                for lang in language_counts
                if lang in contents
            }
        )

    def with_language(
        self, documents: DataFrame, min_margin: float = MIN_MARGIN
    ) -> DataFrame:
        """Add a `language` struct column that depends only on the row's text:

        `best`      the language that compresses the text best; ties go to the more common one
        `margin`    the fraction of bytes saved relative to the runner-up, from 0 to 1
        `accepted`  `best`, or `und` if the margin is below `min_margin`

        Both labels are `und`, with a margin of 0, if the text is null or has no letters, or if the
        model has no languages. With a single language the margin is 1. Long texts are not truncated.
        """
        labels = np.array([*self.dictionaries, UNDETERMINED])
        # Keep `self` out of the UDF closure: the training code imports modules executors may lack.
        contents = list(self.dictionaries.values())

        def identify_batch(texts: pa.Array) -> pa.StructArray:
            compressors = [_build_compressor(content) for content in contents]
            best_indices = np.full(len(texts), -1)
            margins = np.zeros(len(texts))
            for i, text_bytes in enumerate(RaggedArray.of_texts(texts)):
                chunks = _normalize_and_chunk(text_bytes.tobytes())
                sizes = [
                    sum(len(compressor.compress(chunk)) for chunk in chunks)
                    for compressor in compressors
                ]
                if any(sizes):
                    best_size, runner_up_size = sorted([*sizes, np.inf])[:2]
                    best_indices[i], margins[i] = (
                        sizes.index(best_size),
                        1 - best_size / runner_up_size,
                    )
            accepted_indices = np.where(margins >= min_margin, best_indices, -1)
            columns = {
                "best": labels[best_indices],
                "margin": margins,
                "accepted": labels[accepted_indices],
            }
            return pa.record_batch(columns).to_struct_array()

        return_schema = "best string, margin double, accepted string"
        language = batch_udf(documents.sparkSession, identify_batch, return_schema)(
            "text"
        )
        return documents.withColumn("language", language)


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a Zstandard compressor that uses `content` as its dictionary.

    Frame headers are kept minimal because their overhead would reduce the margin for short texts.
    """
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_CHUNK_BYTES,
        dict_size=len(content),
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _normalize_and_chunk(text_bytes: bytes) -> list[bytes]:
    """Lowercase the text, collapse ASCII non-letters to spaces and split it into padded chunks.

    Returns an empty list if the text has no letters.
    """
    text = text_bytes.decode(errors="replace")
    if not any(map(str.isalpha, text)):
        return []
    normalized = b" ".join(text.lower().encode().translate(_LETTERS_ONLY_TABLE).split())
    starts = range(0, len(normalized), _CHUNK_BYTES)
    return [
        b" " + normalized[start : start + _CHUNK_BYTES] + _PADDING for start in starts
    ]
