from __future__ import annotations

import pytest
from pyspark.sql.functions import raise_error

import corpus_pipeline
from headsign.files import Folder
from headsign.llm.__main__ import main
from headsign.session import materialize, new_scratch_path
from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BANNER = generate_text(100, 60)
ITEM = generate_text(101, 25)


def write_documents(spark, data_dir, texts, benchmark_text=ITEM):
    table(spark, texts.items(), DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark_df = table(spark, [(1, benchmark_text)], "item_id bigint, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = {
        1: f"{BANNER}\n{generate_text(1, 200).upper()}",
        2: f"{BANNER}\n{generate_text(2, 200)}",
        3: f"{BANNER}\n{generate_text(3, 30)}",
        4: f"{generate_text(3, 30)} more",
        5: f"{generate_text(5, 200)} {ITEM}",
        6: None,
        7: f"{BANNER}\n{generate_text(2, 200)}",
    }
    data_dir = write_documents(spark, tmp_path, texts)
    docs = raw_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    ids_per_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == raw_df.columns
        docs = materialize(stage(spark, docs, data_dir))
        ids_per_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")]
        )
    assert ids_per_stage == [[2, 3, 4, 5, 7], [2, 3, 4, 5], [2, 3, 5], [2, 3], [2, 3]]
    assert collect_sorted_rows(docs, "doc_id", "decoded") == [
        (2, texts[2]),
        (3, generate_text(3, 30)),
    ]


def test_line_dedup_does_not_hide_benchmark_contamination(spark, tmp_path):
    benchmark_text = "\n".join(generate_text(seed, 15) for seed in (102, 103, 104))
    texts = {
        n: f"{generate_text(n, 100)} {benchmark_text} {generate_text(n + 10, 100)}"
        for n in (1, 2)
    }
    data_dir = write_documents(
        spark, tmp_path, {**texts, 3: generate_text(3, 100)}, benchmark_text
    )
    assert collect_sorted_rows(corpus_pipeline.run(spark, data_dir), "doc_id") == [(3,)]


def test_fully_filtered_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_documents(spark, tmp_path, {None: None, 1: ""})
    ).isEmpty()


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    data_dir = write_documents(spark, tmp_path, {1: ITEM, 2: "short"})
    work_dir = str(tmp_path / "work")
    scratch_dir = Folder(spark, new_scratch_path(spark, "any").rpartition("/")[0])
    initial_entries = scratch_dir.names()
    quality_stage = corpus_pipeline.STAGES[0]
    encoding_stage = corpus_pipeline.STAGES[-1]

    def failing_stage(spark, docs, folder):
        return docs.withColumn("text", raise_error("made to fail").cast("string"))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [quality_stage, (encoding_stage[0], failing_stage)]
    )
    with pytest.raises(Exception, match="made to fail"):
        corpus_pipeline.run(spark, data_dir, work_dir)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(quality_stage[0], failing_stage), encoding_stage]
    )
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir, work_dir), "doc_id", "decoded"
    ) == [(1, ITEM)]
    assert scratch_dir.names() == initial_entries
    with pytest.raises(ValueError, match="other documents"):
        corpus_pipeline.run(
            spark, write_documents(spark, tmp_path / "other", {3: ITEM}), work_dir
        )


def test_each_stage_handles_edge_case_rows_independently(spark, tmp_path):
    data_dir = write_documents(spark, tmp_path, {})
    clean_rows = [
        (None, generate_text(1, 30), None, None, None),
        *[(-1, generate_text(2, 30), "en", "a", 0)] * 2,
    ]
    docs = table(spark, [*enumerate(EDGE_CASE_TEXTS), *clean_rows], DOCUMENTS_SCHEMA)
    counts = [
        stage(spark, docs, data_dir).count() for _, stage in corpus_pipeline.STAGES
    ]
    assert counts == [len(clean_rows), *[docs.count()] * 4]


def test_cli_writes_parquet_output(spark, tmp_path):
    data_dir = write_documents(spark, tmp_path, {1: ITEM})
    output_dir = str(tmp_path / "result")
    main(["quality_verdicts", "--data", data_dir, "--output", output_dir])
    assert collect_sorted_rows(spark.read.parquet(output_dir), "doc_id", "kept") == [
        (1, True)
    ]
