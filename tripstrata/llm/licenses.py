"""Detect license notices anywhere in a document, including slightly reworded ones.

A notice is a tiny part of its document, so whole-document similarity would miss it. Instead, each
document is split into overlapping windows whose MinHash bands are joined to the templates' bands.
Each candidate template is then verified against the full document. Everything runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.llm.frames import join_annotations, let, row_key, text_or_empty
from tripstrata.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate


@dataclass(frozen=True)
class ScanSettings:
    """Match threshold and false-negative bound for license detection.

    A template matches if the document contains at least `least_percent` of its distinct shingles.
    Shingles default to three words, the length of the shortest notices. A window of `window`
    shingles starts every `stride` shingles.

    Each LSH band has a single row, since a short notice is small even relative to a window. A band
    collides if the template's minimum-hash shingle is also the minimum of a window containing it.
    For a template with t shingles, each shingle present in the document is that minimum with
    probability at least 1 / (t + window - 1), and these probabilities are additive. Each template
    gets enough bands to miss its weakest match with probability at most `miss_probability`: 87 for
    one shingle, about 8 for a long text.
    """

    shingle_words: int = 3
    least_percent: int = 80
    window: int = 8
    stride: int = 6
    miss_probability: float = 1e-5

    def __post_init__(self) -> None:
        if not (0 < self.stride < self.window and 0 < self.miss_probability < 1):
            raise ValueError(
                "windows must overlap, and the miss probability lie between 0 and 1"
            )
        if not 0 < self.least_percent <= 100:
            raise ValueError("least_percent must be from 1 to 100")

    def bands(self, num_shingles: Column) -> Column:
        """Return the number of bands for a template with `num_shingles` distinct shingles."""
        collision_prob = F.ceil(num_shingles * self.least_percent / 100) / (
            num_shingles + self.window - 1
        )
        return F.ceil(F.ln(F.lit(self.miss_probability)) / F.log1p(-collision_prob))


def with_licenses(
    documents_df: DataFrame,
    templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Add a `licenses` array with each detected `license` and its best template's `containment`.

    Containment is the exact fraction of the template's shingles found in the document, ignoring
    case and non-alphanumeric characters. Matches are sorted by descending containment, then name.
    Null and empty texts get an empty array, duplicate rows are preserved, and long texts are not
    truncated. Only the given templates and their bands are broadcast unconditionally.
    """
    templates_df = _build_template_df(documents_df.sparkSession, templates, settings)
    min_shingles, max_bands = templates_df.agg(
        F.min(F.size("wanted")), F.max("bands")
    ).first()
    if not min_shingles:
        raise ValueError(
            f"give templates, each of at least {settings.shingle_words} words"
        )

    join_key = row_key("text")
    texts_df = documents_df.select(join_key.alias("row"), "text")
    candidates_df = (
        _window_bands(texts_df, max_bands, settings)
        .join(F.broadcast(_template_bands(templates_df, settings)), "lowest")
        .groupBy("row")
        .agg(F.collect_set("template").alias("facts"))
    )
    candidate_texts_df, template_ids_col = join_annotations(
        texts_df, F.col("row"), candidates_df, F.size("facts"), "inner"
    )
    overlap = F.size(F.array_intersect("shingles", "wanted"))
    containment = F.when(
        100 * overlap >= settings.least_percent * F.size("wanted"),
        overlap / F.size("wanted"),
    )
    ranked_match = F.struct(
        (-F.col("containment")).alias("rank"), "license", "containment"
    )
    matches_df = (
        candidate_texts_df.select(
            "row", template_ids_col, _shingles(settings).alias("shingles")
        )
        .withColumn("template", F.explode(template_ids_col))
        .join(F.broadcast(templates_df), "template")
        .groupBy("row", "license")
        .agg(F.max(containment).alias("containment"))
        .where(F.col("containment").isNotNull())
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(ranked_match)).alias("facts"))
    )
    joined_df, matches_col = join_annotations(
        documents_df, join_key, matches_df, F.size("facts")
    )
    licenses = F.transform(matches_col, lambda match: match.dropFields("rank"))
    return joined_df.withColumn("licenses", F.coalesce(licenses, F.array())).drop(
        matches_col
    )


def _build_template_df(
    spark: SparkSession, templates: Sequence[LicenseTemplate], settings: ScanSettings
) -> DataFrame:
    """Build one row per `template` index with `license`, `text`, `wanted` shingles and `bands`."""
    template_array = F.lit([list(template) for template in templates]).cast(
        "array<array<string>>"
    )
    return (
        spark.range(0, 1, numPartitions=1)
        .select(F.posexplode(template_array).alias("template", "entry"))
        .selectExpr("template", "entry[0] AS license", "entry[1] AS text")
        .withColumn("wanted", F.array_distinct(_shingles(settings)))
        .withColumn(
            "bands", F.when(F.size("wanted") > 0, settings.bands(F.size("wanted")))
        )
    )


def _template_bands(templates_df: DataFrame, settings: ScanSettings) -> DataFrame:
    bands_df = templates_df.withColumn("band", F.explode(F.sequence(F.lit(1), "bands")))
    ranks = F.transform(_shingle_hashes(settings), _minhash_rank)
    return bands_df.select("template", F.array_min(ranks).alias("lowest"))


def _window_bands(
    texts_df: DataFrame, num_bands: int, settings: ScanSettings
) -> DataFrame:
    """Compute the MinHash (`lowest`) per window and band. Codegen avoids materializing the rows."""

    def build_windows(shingles: Column) -> Column:
        max_start = F.greatest(F.size(shingles), F.lit(1))
        starts = F.sequence(F.lit(1), max_start, F.lit(settings.stride))
        return F.transform(
            starts, lambda start: F.slice(shingles, start, settings.window)
        )

    window_hashes = (
        F.coalesce(F.get("window", i), F.lit(0)) for i in range(settings.window)
    )
    return (
        texts_df.select(
            "row",
            F.explode(let(_shingle_hashes(settings), build_windows)).alias("window"),
        )
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(num_bands))))
        .select("row", F.least(*map(_minhash_rank, window_hashes)).alias("lowest"))
    )


def _minhash_rank(shingle: Column) -> Column:
    """Return the shingle's rank in the pseudorandom permutation for the row's `band`."""
    return F.xxhash64(shingle.bitwiseXOR(F.col("band")))


def _words() -> Column:
    """Tokenize the text into lowercase alphanumeric words (Java's `LD` regex class)."""
    return F.array_remove(F.split(F.lower(text_or_empty()), r"\P{LD}+"), "")


def _shingles(settings: ScanSettings) -> Column:
    return _fold_ngrams(
        _words(), settings.shingle_words, lambda acc, word: F.concat_ws(" ", acc, word)
    )


def _shingle_hashes(settings: ScanSettings) -> Column:
    hashes = F.transform(_words(), lambda word: F.xxhash64(word))
    return _fold_ngrams(
        hashes, settings.shingle_words, lambda acc, word: F.xxhash64(acc, word)
    )


def _fold_ngrams(
    values: Column, n: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Left-fold every `n` consecutive values with `combine`."""

    def fold(array: Column) -> Column:
        num_ngrams = F.greatest(F.size(array) - n + 1, F.lit(0))
        ngrams = F.slice(array, 1, num_ngrams)
        for start in range(2, n + 1):
            ngrams = F.zip_with(ngrams, F.slice(array, start, num_ngrams), combine)
        return ngrams

    return let(values, fold)
