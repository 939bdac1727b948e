import numpy as np
import pytest
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from tablegate.llm import queries
from tests.llm.support import (
    EDGE_CASE_DOCS,
    assert_columns_preserved,
    with_conflicting_columns,
    documents,
    random_text,
    mutate_words,
)
from tests.support import create_df

BENCHMARK_ITEM = random_text(40, 900)


def make_documents_df(spark, rows):
    metadata_columns = {"lang": lit("la"), "source": lit(None).cast("string")}
    return documents(spark, rows).withColumns(
        metadata_columns | {"n_chars": length("text").cast("long")}
    )


@pytest.fixture
def folder(spark, tmp_path) -> str:
    benchmark_df = create_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_packed_sequences_reflect_every_stage(spark, folder):
    clean_texts = {n: random_text(150, n) for n in range(20)}
    # The email address is synthetic.
    text_with_email = (
        f"{random_text(50, 24)} ann@mail.example.com {random_text(50, 25)}"
    )
    dirty_rows = [
        (20, "404 -- 17"),
        (21, clean_texts[1]),
        (22, mutate_words(clean_texts[2], 1, seed=1)),
    ]
    dirty_rows += [
        (23, f"{random_text(90, 23)} {BENCHMARK_ITEM}"),
        (24, text_with_email),
    ]
    make_documents_df(spark, [*clean_texts.items(), *dirty_rows]).write.parquet(
        f"{folder}/documents.parquet"
    )

    encode = Tokenizer.from_file(queries.tokenizer_file()).encode
    expected = clean_texts | {
        24: text_with_email.replace("ann@mail.example.com", "<EMAIL>")
    }
    pieces = corpus_pipeline.run(spark, folder).collect()
    actual = {row.doc_id: np.frombuffer(row.ids, "<u4").tolist() for row in pieces}
    assert actual == {n: [*encode(text).ids, 1] for n, text in expected.items()}


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_every_stage_handles_edge_case_rows_and_empty_tables(spark, folder, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs_df = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_DOCS))
    result_df = stage(spark, docs_df, folder)
    output_ids = {row.doc_id for row in result_df.collect()}
    input_ids = {doc_id for doc_id, _ in EDGE_CASE_DOCS}
    if name == "language_id":
        assert {-10, 11, 12, 13, None} <= output_ids <= input_ids - {1, 2, 3, 5}
    else:
        assert output_ids == input_ids - ({11} if name == "near_dedup" else set())
    if name != "packing":
        assert result_df.dtypes == docs_df.dtypes
        assert_columns_preserved(result_df)
    assert stage(spark, docs_df.limit(0), folder).collect() == []
