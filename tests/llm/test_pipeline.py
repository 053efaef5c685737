import pyarrow as pa

import corpus_pipeline
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_table,
    make_edge_case_table,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tripstrata.llm import bpe
from tripstrata.llm.queries import VOCABULARY

QUESTION = generate_text("question", 20)
# Fake password, used only for testing.
TEXT_WITH_SECRET = f"{generate_text('leak', 50)} password=5be81f07c3d9a2e46b"


def test_applies_all_stages_end_to_end(spark, tmp_path):
    # Synthetic low-quality texts.
    noisy_texts = [generate_text(seed, 40).replace(" ", "### ") for seed in range(20)]
    clean_texts = [generate_text(seed, 40) for seed in range(20, 40)]
    long_text = generate_text("long", 500)
    other_texts = [
        f"{clean_texts[0]} more",
        f"{generate_text(0, 9)} {QUESTION}",
        f"{QUESTION} {long_text}",
        TEXT_WITH_SECRET,
    ]
    table = make_documents_table([*noisy_texts, *clean_texts, *other_texts])
    data_dir = write_corpus(tmp_path, table, [QUESTION], quality=[0] * 20 + [1] * 20)

    result_df = corpus_pipeline.run(spark, data_dir)
    rows = bpe.with_decoded_bytes(result_df, bpe.Vocabulary.read(VOCABULARY)).collect()
    assert {row.doc_id: row.decoded.decode() for row in rows} == {
        **dict(enumerate(clean_texts, 20)),
        42: long_text,
        43: f"{generate_text('leak', 50)} password=[SECRET]",
    }
    assert all(
        row.decodes_to_text and row.n_tokens == len(row.token_ids) for row in rows
    )


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, tmp_path):
    table = pa.concat_tables(
        [make_edge_case_table(), make_documents_table([TEXT_WITH_SECRET], doc_id=[60])]
    )
    data_dir = write_corpus(tmp_path, table, [generate_text("long", 13)])
    docs = input_df = with_conflicting_columns(spark.createDataFrame(table))
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == input_df.dtypes
    rows = docs.collect()
    assert len(rows) == len(table) - 2
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in rows
    )
    assert_conflicting_columns_preserved(rows)
    assert encode(spark, docs, data_dir).where("decodes_to_text").count() == len(rows)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus(tmp_path, make_documents_table([]))
        ).collect()
        == []
    )
