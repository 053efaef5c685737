"""Incrementally maintain corpus token totals by source, language and tokenizer.

Changes are signed delta rows: an insert adds a document's count, a delete subtracts it, and an
update does both. Totals are sums of deltas, so cost scales with the batch rather than the corpus.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.llm.bpe import with_token_counts
from tripstrata.llm.vocabulary import Vocabulary
from tripstrata.sources.files import Folder

GROUP_COLUMNS = ("source", "lang", "tokenizer")

_COUNT_COLUMNS = ("documents", "tokens")
_DELTA_COLUMNS = ("documents_change", "tokens_change")
_COLUMN_TYPES = {
    **dict.fromkeys(GROUP_COLUMNS, "string"),
    **dict.fromkeys(_COUNT_COLUMNS + _DELTA_COLUMNS, "long"),
}
_COMMIT_FOLDER_REGEX = re.compile(r"(\d{10})-(.+)")


def count_tokens(documents: DataFrame, *vocabularies: Vocabulary) -> DataFrame:
    """Return `doc_id`, `source`, `lang`, `tokenizer` and `n_tokens` for each row and vocabulary.

    Rows without text have 0 tokens. Additional vocabularies require no extra scans of the text.
    """
    exploded_counts = F.explode_outer("token_counts").alias("tokenizer", "n_tokens")
    return with_token_counts(documents, vocabularies).select(
        "doc_id", "source", "lang", exploded_counts
    )


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    """Return positive deltas for inserted documents. Rows are not deduplicated."""
    return _to_signed_deltas(counts, 1)


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    """Return negative deltas for deleted documents, given their previously recorded counts."""
    return _to_signed_deltas(counts, -1)


def build_update_deltas(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Return deltas for documents whose token count, source, language or tokenizer changed."""
    return build_delete_deltas(old_counts).unionByName(build_insert_deltas(new_counts))


@dataclass(frozen=True)
class TokenLedger:
    """Stores a snapshot of the totals per committed batch in a Parquet folder `<number>-<batch id>`.

    Each batch is written to a staging folder and committed by renaming it, so commits are atomic
    and safe to retry after any failure. Concurrent writers are not supported.
    """

    folder: Folder

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> TokenLedger:
        return cls(Folder(spark, str(path)))

    def batches(self) -> list[str]:
        """Return the committed batch ids in commit order."""
        return list(self._commits())

    def totals(self, as_of: str | int | None = None) -> DataFrame:
        """Return `documents` and `tokens` per source, language and tokenizer as of a batch.

        Defaults to the latest batch. Null keys are kept; groups without documents are excluded.
        """
        return (
            self._read(as_of)
            .where(F.col("documents") > 0)
            .select(*GROUP_COLUMNS, *_COUNT_COLUMNS)
        )

    def changes(self, batch_id: str | int) -> DataFrame:
        """Return a batch's net change in `documents` and `tokens` for each affected group."""
        net_deltas = self._read(batch_id).select(*GROUP_COLUMNS, *_DELTA_COLUMNS)
        return net_deltas.toDF(*GROUP_COLUMNS, *_COUNT_COLUMNS).where(
            "documents != 0 OR tokens != 0"
        )

    def commit(self, deltas: DataFrame, batch_id: str | int) -> bool:
        """Apply `deltas` to the totals, or return False if `batch_id` is already committed.

        The signature matches `foreachBatch`. Empty batches are committed too. Raises ValueError
        if a total would become negative or a group would have tokens but no documents.
        """
        batch_key = str(batch_id)
        commits = self._commits()
        if not batch_key:
            raise ValueError("a batch needs an id")
        if batch_key in commits:
            return False
        batch_df = deltas.select(*GROUP_COLUMNS, *_COUNT_COLUMNS, *_COUNT_COLUMNS).toDF(
            *_COLUMN_TYPES
        )
        combined_df = self.totals().unionByName(batch_df, allowMissingColumns=True)
        sum_exprs = (
            F.zeroifnull(F.sum(column)).alias(column)
            for column in _COUNT_COLUMNS + _DELTA_COLUMNS
        )
        staging_folder = self.folder / f"staged-{uuid.uuid4().hex}"
        combined_df.groupBy(*GROUP_COLUMNS).agg(*sum_exprs).write.parquet(
            staging_folder.path
        )

        is_invalid = "least(documents, tokens) < 0 OR (documents = 0 AND tokens > 0)"
        if invalid_row := _read_totals(staging_folder).where(is_invalid).first():
            raise ValueError(
                f"batch {batch_key} takes away what was never added: {invalid_row}"
            )
        staging_folder.rename_to(
            self.folder / f"{len(commits):010d}-{quote(batch_key, safe='')}"
        )
        return True

    def _commits(self) -> dict[str, Folder]:
        matches = filter(None, map(_COMMIT_FOLDER_REGEX.fullmatch, self.folder.names()))
        return {unquote(match[2]): self.folder / match[0] for match in matches}

    def _read(self, batch_id: str | int | None) -> DataFrame:
        commits = self._commits()
        if batch_id is not None:
            return _read_totals(commits[str(batch_id)])
        if commits:
            return _read_totals(commits.popitem()[1])
        null_cols = (
            F.lit(None).cast(data_type).alias(name)
            for name, data_type in _COLUMN_TYPES.items()
        )
        return self.folder.spark.range(0).select(*null_cols)


def _read_totals(folder: Folder) -> DataFrame:
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _COLUMN_TYPES.items()
    )
    return folder.spark.read.schema(schema).parquet(folder.path)


def _to_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    return counts.select(
        *(F.col(name).cast("string") for name in GROUP_COLUMNS),
        F.lit(sign).cast("long").alias("documents"),
        (sign * F.zeroifnull("n_tokens")).cast("long").alias("tokens"),
    )
