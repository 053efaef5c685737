"""Detect and redact passwords, tokens and keys in text.

High-recall regexes extract candidates, most of which are false positives such as checksums, long
identifiers and placeholders. A random forest trained on labelled findings filters those out using
the value's length, character transitions and dictionary coverage, the document path and the
surrounding tokens. Scanning requires no shuffle.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.llm.batches import batch_udf
from tripstrata.llm.trees import RandomForest
from tripstrata.llm.word_counts import get_frequent_words

MAX_TRAINING_ROWS = 20_000
MAX_DICTIONARY_WORDS = 50_000
MIN_SCORE = 0.5
REDACTED = "[SECRET]"

# Each pattern captures the candidate in group 1. If several start at one offset, the last rule wins.
_CANDIDATE_RULES = {
    "long_token": re.compile(r"([\w+/-]{16,}(?:==?(?![\w\"']))?)", re.ASCII),
    "assigned_value": re.compile(
        r"""[:=] {0,8}["']?(?!//|[A-Za-z_.-]+[:=])([^\s"',;]{8,})"""
    ),
    "url_password": re.compile(r"://[^\s:/@]+:([^\s/@]{4,})@"),
    "private_key": re.compile(
        r"PRIVATE KEY-----\s+([\w+/][\w+/=\s]{30,}[\w+/=])", re.ASCII
    ),
}
_PLAIN_WORD_REGEX = re.compile(r"[A-Z]?[a-z]+")
_CONTEXT_TOKEN_REGEX = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[:=@]")
_CONTEXT_CHARACTERS = 48
_MAX_CONTEXT_TOKENS = 80
_PREDICTION_BATCH_SIZE = 10_000

# Map lowercase letters, uppercase letters and digits to 0, 1 and 2, and all other bytes to 3.
_CHARACTER_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits)
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHARACTER_CLASSES)
            if chr(byte) in chars
        ),
        len(_CHARACTER_CLASSES),
    )
    for byte in range(256)
)
_TRANSITIONS = [(first, second) for first in range(4) for second in range(4)]

# Common config and placeholder terms that a prose corpus may lack.
_TECHNICAL_WORDS = (
    "access admin auth change client config default dummy environ example here insert local"
    " passwd password placeholder private public sample secret string test token user value your"
).split()


class Finding(NamedTuple):
    """A candidate `value` with the text `before` and `after` it, in the document at `path`."""

    path: str
    before: str
    value: str
    after: str


def build_corpus_dictionary(
    documents: DataFrame, max_words: int = MAX_DICTIONARY_WORDS
) -> list[str]:
    """Return a sorted list of frequent corpus words (4+ ASCII letters) and technical terms."""
    normalized_word = F.regexp_extract(
        F.lower(F.col("word").cast("string")), r"^\W*([a-z]{4,})\W*$", 1
    )
    corpus_words = (
        get_frequent_words(documents, max_words)
        .select(normalized_word)
        .toArrow()[0]
        .to_pylist()
    )
    return sorted({*corpus_words, *_TECHNICAL_WORDS} - {""})


@dataclass(frozen=True)
class _FeatureExtractor:
    """Converts findings to feature vectors. `cues` lists the path and context tokens to encode."""

    dictionary: ahocorasick.Automaton
    cues: Sequence[str]

    @classmethod
    def learn(
        cls, findings: Sequence[Finding], dictionary: Sequence[str]
    ) -> _FeatureExtractor:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for word in (*dictionary, *_TECHNICAL_WORDS):
            automaton.add_word(word)
        automaton.make_automaton()
        token_counts = Counter(
            chain.from_iterable(
                sorted(_extract_context_tokens(finding)) for finding in findings
            )
        )
        return cls(
            automaton,
            [token for token, _ in token_counts.most_common(_MAX_CONTEXT_TOKENS)],
        )

    def of(self, findings: Sequence[Finding]) -> np.ndarray:
        return np.array([self._of_one(finding) for finding in findings], float)

    def _of_one(self, finding: Finding) -> list[float]:
        value = finding.value
        context_tokens = _extract_context_tokens(finding)
        length = max(len(value), 1)
        char_classes = value.encode("ascii", "replace").translate(_BYTE_TO_CLASS)
        transitions = Counter(pairwise(char_classes))
        matched_chars = sum(
            size for _, size in self.dictionary.iter_long(value.lower())
        )
        return [
            len(value),
            -sum(count * math.log2(count / length) for count in Counter(value).values())
            / length,
            matched_chars / length,
            sum(first != second for first, second in pairwise(char_classes)) / length,
            *(transitions[pair] / length for pair in _TRANSITIONS),
            *(token in context_tokens for token in self.cues),
        ]


@dataclass(frozen=True)
class SecretScanner:
    """Scores candidates from 0 to 1 and classifies those at or above `least_score` as secrets.

    Null and empty texts have no candidates, and a null path is treated as an empty string. Long
    texts are not truncated, and duplicate rows are preserved.
    """

    features: _FeatureExtractor
    forest: RandomForest
    least_score: float = MIN_SCORE

    @classmethod
    def train(
        cls,
        findings: DataFrame,
        dictionary: Sequence[str],
        training_rows: int = MAX_TRAINING_ROWS,
    ) -> SecretScanner:
        """Train on labelled `findings`, which must have the `Finding` fields and `is_secret`.

        At most `training_rows` distinct labelled rows are sampled by hash and collected.
        """
        columns = (F.coalesce(name, F.lit("")).alias(name) for name in Finding._fields)
        labelled_df = (
            findings.select(*columns, F.col("is_secret").cast("int"))
            .dropna()
            .distinct()
        )
        sample = labelled_df.orderBy(F.xxhash64(*labelled_df.columns)).take(
            training_rows
        )
        labels = np.array([row.is_secret for row in sample])
        if len(set(labels)) < 2:
            raise ValueError("training needs both real secrets and false alarms")
        examples = [Finding(*row[:-1]) for row in sample]
        extractor = _FeatureExtractor.learn(examples, dictionary)
        return cls(extractor, RandomForest.fit(extractor.of(examples), labels))

    def with_findings(
        self, documents: DataFrame, path_col: str = "source"
    ) -> DataFrame:
        """Add a `findings` array of each row's candidates in order, without the matched values.

        Each has `start` and `end` (zero-based code point offsets), `rule`, `score` and `is_secret`.
        """
        fields = {"start": "int32", "end": "int32", "rule": "string", "score": "double"}
        arrow_type = pa.list_(pa.struct([*fields.items(), ("is_secret", "bool")]))

        def scan_batch(texts: list[str | None], paths: list[str | None]) -> pa.Array:
            return pa.array(self._scan(texts, paths), arrow_type)

        return_type = "array<struct<start int, end int, rule string, score double, is_secret boolean>>"
        return documents.withColumn(
            "findings", _apply_text_udf(documents, path_col, scan_batch, return_type)
        )

    def redact(self, documents: DataFrame, path_col: str = "source") -> DataFrame:
        """Replace each secret in the `text` column with `[SECRET]`, merging overlapping spans."""

        def redact_batch(texts: list[str | None], paths: list[str | None]) -> pa.Array:
            return pa.array(
                map(_redact_text, texts, self._scan(texts, paths)), pa.string()
            )

        return documents.withColumn(
            "text", _apply_text_udf(documents, path_col, redact_batch, "string")
        )

    def score(self, findings: Sequence[Finding]) -> Iterator[float]:
        """Yield the predicted probability that each finding is a real secret."""
        for start in range(0, len(findings), _PREDICTION_BATCH_SIZE):
            batch = findings[start : start + _PREDICTION_BATCH_SIZE]
            yield from self.forest.predict(self.features.of(batch)).tolist()

    def _scan(
        self, texts: list[str | None], paths: list[str | None]
    ) -> list[list[tuple]]:
        spans_by_text = [_find_candidates(text or "") for text in texts]
        scores = self.score(
            [
                _build_finding(path or "", text, start, end)
                for text, path, spans in zip(texts, paths, spans_by_text)
                for start, end, _ in spans
            ]
        )
        return [
            [
                (*span, score, score >= self.least_score)
                for span, score in zip(spans, scores)
            ]
            for spans in spans_by_text
        ]


def _apply_text_udf(
    documents: DataFrame, path_col: str, func: Callable, return_type: str
) -> Column:
    """Apply `func` as a batch UDF, passing the text and path columns as Python lists."""

    def process_batch(texts: pa.Array, paths: pa.Array) -> pa.Array:
        return func(texts.to_pylist(), paths.to_pylist())

    input_cols = (
        F.make_valid_utf8(F.col(name).cast("string")) for name in ("text", path_col)
    )
    return batch_udf(documents.sparkSession, process_batch, return_type)(*input_cols)


def _find_candidates(text: str) -> list[tuple[int, int, str]]:
    spans_by_start = {
        match.start(1): (*match.span(1), rule)
        for rule, pattern in _CANDIDATE_RULES.items()
        for match in pattern.finditer(text)
        if match[1] != REDACTED
        and not (rule == "long_token" and _PLAIN_WORD_REGEX.fullmatch(match[1]))
    }
    return sorted(spans_by_start.values())


def _build_finding(path: str, text: str, start: int, end: int) -> Finding:
    before = text[max(start - _CONTEXT_CHARACTERS, 0) : start]
    return Finding(path, before, text[start:end], text[end : end + _CONTEXT_CHARACTERS])


def _extract_context_tokens(finding: Finding) -> set[str]:
    tokens_by_location = {
        "path": _CONTEXT_TOKEN_REGEX.findall(finding.path),
        "before": _CONTEXT_TOKEN_REGEX.findall(finding.before)[-3:],
        "start": [finding.value[:3]],
        "after": _CONTEXT_TOKEN_REGEX.findall(finding.after)[:1],
    }
    return {
        f"{location} {token.lower()}"
        for location, tokens in tokens_by_location.items()
        for token in tokens
    }


def _redact_text(text: str | None, findings: Sequence[tuple]) -> str | None:
    parts, cursor = [], 0
    for start, end, *_, is_secret in findings:
        if is_secret:
            if start >= cursor:
                parts += [text[cursor:start], REDACTED]
            cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if parts else text
