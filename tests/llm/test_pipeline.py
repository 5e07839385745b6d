"""Test that each corpus pipeline stage is applied to the previous stage's output."""

from random import Random

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_words,
    random_text,
    with_clashing_columns,
)

EXTRA_COLUMNS_DDL = ", lang string, source string, n_chars long"


def write_tables(spark, base_dir, rows, items):
    docs = documents(
        spark,
        [(*row, "en", "site", len(row[1] or "")) for row in rows],
        EXTRA_COLUMNS_DDL,
    )
    with_clashing_columns(docs).write.parquet(str(base_dir / "documents.parquet"))
    benchmark = spark.createDataFrame(
        list(enumerate(items)), "item_id long, text string"
    )
    benchmark.write.parquet(str(base_dir / "benchmark.parquet"))
    return with_clashing_columns(docs).dtypes


def test_injected_bad_data_is_removed_at_expected_stage(spark, tmp_path):
    rng = Random(0)
    item = random_words(rng, 30)
    boilerplate = "Subscribe to our newsletter."
    clean = {doc_id: random_text(rng, 300) for doc_id in range(30)} | {
        None: random_text(rng, 9000)
    }
    rows = [(doc_id, f"{boilerplate}\n{text}") for doc_id, text in clean.items()]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (200, clean[3]),
        (201, clean[3].title()),
        rows[4],
    ]
    rows += [
        (300, f"{random_text(rng, 200)} {' '.join(apply_random_edits(rng, item, 2))}")
    ]
    input_dtypes = write_tables(spark, tmp_path, rows, [" ".join(item)])

    packed = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect()
    stage_names = dict(corpus_pipeline.STAGES)
    stages = [
        spark.read.parquet(f"{tmp_path}/out/corpus/{name}") for name in stage_names
    ]
    assert all(stage.dtypes == input_dtypes for stage in stages[:-1])
    filtered, stripped, deduplicated, decontaminated = (
        stage.collect() for stage in stages[:-1]
    )
    assert {row.doc_id for row in filtered} == {*clean, 200, 201, 300}
    assert len(stripped) == len(filtered)
    assert all(
        boilerplate not in row.text and row.n_chars == len(row.text) for row in stripped
    )
    assert sorted(str(row.doc_id) for row in deduplicated) == sorted(
        map(str, [*clean, 300])
    )
    assert {row.doc_id: row.text for row in decontaminated} == clean
    assert {row.doc_id for row in packed} == set(clean)
    assert {row.doc_id for row in packed if row.piece} == {None}


def test_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
