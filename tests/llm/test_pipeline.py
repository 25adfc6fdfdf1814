"""Test the corpus pipeline stages, from raw documents to packed sequences."""

from collections import Counter
from uuid import uuid4

import corpus_pipeline
from seatwise import workspace
from seatwise.workspace import materialize_table
from tests.llm.documents import (
    make_empty_documents,
    make_edge_case_documents,
    with_clashing_columns,
)


def test_each_stage_processes_previous_stage_output(spark, sample_data):
    sample = spark.read.parquet(f"{sample_data}/documents.parquet")
    base_doc = sample.filter("n_chars BETWEEN 3000 AND 6000").orderBy("doc_id").first()
    # Synthetic rows based on a sample document: duplicates, a near-duplicate and a text with no letters.
    synthetic = [
        (-9, base_doc.text + " " * 50),
        (-8, base_doc.text + " "),
        (-7, base_doc.text + " the end"),
        (-6, "12 34 !?"),
    ]
    synthetic = spark.createDataFrame(
        [(*row, base_doc.lang, base_doc.source, len(row[1])) for row in synthetic],
        sample.schema,
    )
    docs = with_clashing_columns(sample.union(synthetic)).union(
        make_edge_case_documents(spark).replace(5, -5, "doc_id")
    )
    input_dtypes = docs.dtypes
    id_counts = {
        "input": Counter(row.doc_id for row in docs.select("doc_id").collect())
    }
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs = materialize_table(stage(spark, docs, sample_data))
        assert docs.dtypes == input_dtypes
        id_counts[name] = Counter(row.doc_id for row in docs.select("doc_id").collect())

    def get_synthetic_ids_after(stage_name: str) -> list[int]:
        return [doc_id for doc_id in (-9, -8, -7, -6) if id_counts[stage_name][doc_id]]

    assert get_synthetic_ids_after("language_id") == [-9, -8, -7]
    assert get_synthetic_ids_after("exact_dedup") == [
        -9,
        -7,
    ] and get_synthetic_ids_after("near_dedup") == [-9]
    assert id_counts["language_id"].total() > 0.98 * id_counts["input"].total()
    assert id_counts["near_dedup"] < id_counts["exact_dedup"] < id_counts["language_id"]
    assert (
        set(id_counts["mixing"]) <= set(id_counts["near_dedup"])
        and max(id_counts["mixing"].values()) > 2
    )
    first_pieces = (
        pack(spark, docs, sample_data).selectExpr("inline(pieces)").filter("start = 0")
    )
    assert Counter(row.doc_id for row in first_pieces.collect()) == id_counts["mixing"]


def test_empty_input_yields_no_sequences_and_intermediate_tables_are_cleaned_up(
    spark, tmp_path, monkeypatch
):
    def spy_on_stage(stage):
        return lambda *args: table_counts.append(
            len(list(tmp_path.glob("seatwise-*")))
        ) or stage(*args)

    table_counts = []
    monkeypatch.setattr(
        workspace, "new_folder", lambda _: f"{tmp_path}/seatwise-{uuid4().hex}"
    )
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    make_empty_documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    assert (
        table_counts == [0, 1, 1, 1, 1] and len(list(tmp_path.glob("seatwise-*"))) == 1
    )
