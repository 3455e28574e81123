"""End-to-end pipeline tests on a corpus seeded with known cases. All PII is synthetic."""

import pytest

import corpus_pipeline
from subledger.llm.__main__ import main
from subledger.operators.rows import from_values
from subledger.session import materialize
from tests.llm.rows import EDGE_CASE_TEXTS, collect_by_id, generate_text

DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, score string"
)

CLEAN_DOCS = {n: generate_text(n, 60 + 25 * n) for n in range(40)}
LOW_QUALITY_DOCS = {
    100 + n: generate_text(100 + n, 60 + 50 * n).replace(" ", "### ") for n in range(15)
}
DUPLICATE_DOCS = {200: CLEAN_DOCS[3], 201: CLEAN_DOCS[39] + " more"}
BENCHMARK_QUESTION = generate_text(300, 30)
CONTAMINATED_DOCS = {
    300: f"{generate_text(301, 99)} {BENCHMARK_QUESTION} {generate_text(302, 99)}"
}
PII_DOCS = {
    400: f"{generate_text(400, 200)} write to some.one@example.org {generate_text(401, 200)}"
}


def write_corpus(spark, data_dir, texts: dict) -> str:
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS))
        for doc_id in texts
        if doc_id in CLEAN_DOCS or doc_id in LOW_QUALITY_DOCS
    ]
    docs = [(doc_id, text, None, None, None, "extra") for doc_id, text in texts.items()]
    tables = {
        "documents": (docs, DOCUMENTS_SCHEMA),
        "labels": (labels, "doc_id long, quality int"),
        "benchmark": (
            [(1, BENCHMARK_QUESTION)] if texts else [],
            "item_id long, text string",
        ),
    }
    for name, (rows, schema) in tables.items():
        from_values(spark, rows, schema).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    texts = (
        CLEAN_DOCS
        | LOW_QUALITY_DOCS
        | DUPLICATE_DOCS
        | CONTAMINATED_DOCS
        | PII_DOCS
        | dict(enumerate(EDGE_CASE_TEXTS, start=500))
    )
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), texts)


def test_each_stage_affects_only_its_target_documents(spark, as_if_large, corpus):
    docs, stage_outputs = spark.read.parquet(f"{corpus}/documents.parquet"), {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus))
        assert docs.dtypes == input_dtypes
        stage_outputs[name] = {
            doc_id: row.text
            for doc_id, row in collect_by_id(docs).items()
            if doc_id < 500
        }

    assert (
        stage_outputs["quality"]
        == CLEAN_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS | PII_DOCS
    )
    assert stage_outputs["near_duplicates"] == CLEAN_DOCS | CONTAMINATED_DOCS | PII_DOCS
    assert stage_outputs["decontamination"] == CLEAN_DOCS | PII_DOCS
    redacted = PII_DOCS[400].replace("some.one@example.org", "<EMAIL>")
    assert stage_outputs["personal_data"] == CLEAN_DOCS | {400: redacted}
    assert collect_by_id(docs)[400].n_chars == len(redacted)

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, corpus).collect()
    assert {row.doc_id for row in pieces} == collect_by_id(docs).keys()
    assert all(
        len(row.ids) == 4 * row.length <= 4 * (2048 - row.offset) for row in pieces
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {})).collect() == []


def test_failed_run_resumes_after_last_completed_stage(
    spark, corpus, warehouse, monkeypatch
):
    def failing_stage(spark, docs, sf_dir):
        return docs.where("raise_error('stopped') IS NULL")

    first_stage = corpus_pipeline.decontaminate
    second_stage = corpus_pipeline.filter_quality
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", failing_stage)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, corpus, warehouse)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", failing_stage), ("second", second_stage)]
    )
    result_df = corpus_pipeline.run(spark, corpus, warehouse).where("doc_id < 500")
    assert (
        collect_by_id(result_df).keys()
        == (CLEAN_DOCS | DUPLICATE_DOCS | PII_DOCS).keys()
    )


def test_cli_writes_job_output(spark, corpus, tmp_path):
    main(["benchmark_overlap", "--data", corpus, "--output", f"{tmp_path}/overlap"])
    assert collect_by_id(
        spark.read.parquet(f"{tmp_path}/overlap").where("contaminated")
    ).keys() == {300}
