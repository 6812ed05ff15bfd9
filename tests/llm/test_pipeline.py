"""End-to-end corpus pipeline tests. All documents, including insults and email addresses, are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    write_corpus_tables,
    generate_text,
    with_conflicting_columns,
)
from tests.measuring import list_working_dirs
from tillgate.llm.tables import CORPUS_SCHEMAS, read_corpus
from tillgate.llm.tokenization import load_model
from tillgate.plans.workspace import materialize

BENCHMARK_ITEM = generate_text(0, 40)
TEXTS = {
    1: generate_text(1, 20_000),
    2: f"{generate_text(2, 60)} you stupid 1d10t",
    3: f"{generate_text(1, 20_000)} and a little more",
    4: f"{generate_text(4, 100)} {BENCHMARK_ITEM} {generate_text(5, 100)}",
    5: f"{generate_text(6, 30)} kim@example.com",
    6: None,
    7: "",
    None: generate_text(7, 30),
}


@pytest.fixture
def folder_of(spark, tmp_path):
    def make_data_dir(rows: list[tuple]) -> str:
        return write_corpus_tables(
            tmp_path,
            documents=with_conflicting_columns(
                spark.createDataFrame(rows, CORPUS_SCHEMAS["documents"])
            ),
            labels=spark.createDataFrame(
                [(2, None, 1), (5, 1, 0), (4, 1, None)], CORPUS_SCHEMAS["labels"]
            ),
            benchmark=spark.createDataFrame(
                [(1, BENCHMARK_ITEM)], CORPUS_SCHEMAS["benchmark"]
            ),
        )

    return make_data_dir


def test_each_stage_transforms_only_the_targeted_documents(spark, folder_of):
    rows = [
        (doc_id, text, None, None, len(text) if text else None)
        for doc_id, text in TEXTS.items()
    ]
    data_dir = folder_of(rows * 2)
    outputs = [read_corpus(spark, data_dir, "documents")]
    for _, run_stage in corpus_pipeline.STAGES:
        outputs.append(materialize(run_stage(spark, outputs[-1], data_dir)))
    assert all(output.dtypes == outputs[0].dtypes for output in outputs[:-1])

    ids = [
        sorted(row.doc_id or 0 for row in output.select("doc_id").collect())
        for output in outputs[1:]
    ]
    assert ids == [
        sorted([0, 1, 3, 4, 5, 6, 7] * 2),
        [0, 1, 4, 5, 6],
        [0, 1, 5, 6],
        [0, 1, 5, 6],
        [0, 1, 5, 6],
    ]
    assert all(
        row.n_chars == len(row.text)
        for row in outputs[-2].filter("text IS NOT NULL").collect()
    )
    processor = load_model().processor()
    decoded = {
        row.doc_id: processor.decode(row.piece_ids)
        for row in outputs[-1].filter("n_pieces > 0").collect()
    }
    assert decoded == {
        None: TEXTS[None],
        1: TEXTS[1],
        5: f"{generate_text(6, 30)} [EMAIL]",
    }


def test_run_retains_only_stage_outputs(spark, folder_of):
    data_dir = folder_of(
        [(doc_id, TEXTS[doc_id], None, None, None) for doc_id in (2, 4, 5)]
    )
    dirs_before = list_working_dirs(spark)
    encoded_df = corpus_pipeline.run(spark, data_dir)
    (run_dir,) = list_working_dirs(spark) - dirs_before
    assert {table.name for table in run_dir.iterdir()} == {
        name for name, _ in corpus_pipeline.STAGES
    }
    assert [(row.doc_id, row.round_trip) for row in encoded_df.collect()] == [(5, True)]


def test_empty_input_returns_no_rows(spark, folder_of):
    assert corpus_pipeline.run(spark, folder_of([])).collect() == []
