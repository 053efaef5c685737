import re

import pytest
from pyspark.sql import functions as F

from tests.compare import get_physical_plan
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_table,
    generate_text,
    write_corpus,
)
from tripstrata.limits import MAX_BROADCAST_ROWS
from tripstrata.llm.frames import join_annotations, prefilter_by_bitmap, row_key
from tripstrata.llm.queries import (
    benchmark_contamination,
    document_licenses,
    quality_rule_verdicts,
)


def test_bitmap_prefilter_has_no_false_negatives_and_few_false_positives(
    spark, configure
):
    configure(MAX_BROADCAST_ROWS.setting, 50)
    df = spark.range(10_000)
    candidate_ids = {
        row.id
        for row in prefilter_by_bitmap(df, spark.range(0, 10_000, 50), "id").collect()
    }
    assert candidate_ids >= set(range(0, 10_000, 50)) and len(candidate_ids) < 1_000


@pytest.mark.parametrize("most_rows", [0, 1_000])
def test_joins_annotations_to_duplicate_rows_and_null_ids(
    odd_documents, configure, most_rows
):
    configure(MAX_BROADCAST_ROWS.setting, most_rows)
    subset_df = odd_documents.where("doc_id IS NULL OR doc_id IN (0, 50)")
    annotations_df = subset_df.select(
        row_key("text").alias("row"), F.col("doc_id").alias("facts")
    ).distinct()
    joined_df, annotation_col = join_annotations(
        odd_documents, row_key("text"), annotations_df, F.lit(1), "inner"
    )
    rows = joined_df.orderBy("doc_id").collect()
    assert [row[annotation_col] for row in rows] == [None, 0, 50, 50, 50]
    assert joined_df.columns == [*odd_documents.columns, annotation_col]
    assert_conflicting_columns_preserved(rows)


@pytest.mark.parametrize(
    "query", [benchmark_contamination, document_licenses, quality_rule_verdicts]
)
def test_join_above_broadcast_limit_does_not_shuffle_text(
    spark, configure, tmp_path, query
):
    texts = [
        *(f"{generate_text(seed, 30)}\nAll rights reserved" for seed in range(5)),
        generate_text(5, 30),
    ]
    data_dir = write_corpus(
        tmp_path, make_documents_table(texts), [generate_text(1, 20)]
    )
    expected = sorted(query(spark, data_dir).collect())
    configure(MAX_BROADCAST_ROWS.setting, 0)
    result_df = query(spark, data_dir)
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", get_physical_plan(result_df))
    assert shuffle_inputs and not any("text#" in columns for columns in shuffle_inputs)
    assert sorted(result_df.collect()) == expected
