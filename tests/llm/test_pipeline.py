"""Test that each pipeline stage removes only the bad data injected for it."""

from random import Random

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    FOREIGN_TEXTS,
    EDGE_CASE_ROWS,
    SYLLABLES,
    replace_random_words,
    generate_text,
    write_table,
)
from tests.llm.test_near_duplicates import cluster_duplicates
from tests.llm.test_packing import assert_well_packed, expected_pieces
from tests.support import assert_same_rows

CLEAN_ROWS = [
    (n, generate_text(n, 200, lang), lang)
    for n, lang in enumerate([*SYLLABLES] * 20, 100)
]
BENCHMARK_ITEMS = [(1, generate_text(500, 30))]


def test_each_stage_removes_its_injected_faults(spark, tmp_path):
    # The password is a fake test value.
    bad_rows = [
        (200, "12345", "ka"),
        (201, CLEAN_ROWS[0][1], "ka"),
        (202, replace_random_words(CLEAN_ROWS[1][1], 2, 1), None),
        (203, f"{generate_text(501)} {BENCHMARK_ITEMS[0][1]}", "ka"),
        (204, f"{generate_text(502)} password=hunter22 {generate_text(503)}", "ka"),
        (205, FOREIGN_TEXTS[0], None),
    ]
    write_table(tmp_path, "benchmark", BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    data_dir = write_table(
        tmp_path, "documents", DOCUMENTS_SCHEMA, CLEAN_ROWS + bad_rows
    )
    packed = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out")).collect()

    remaining_ids = {row[0] for row in CLEAN_ROWS + bad_rows}
    for (name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [{200, 205}, {201, 202}, {203}, set()]
    ):
        stage_output = spark.read.parquet(str(tmp_path / "out" / name))
        remaining_ids -= dropped_ids
        assert stage_output.columns == corpus_pipeline.DOCUMENT_COLUMNS
        assert_same_rows(stage_output.select("doc_id"), zip(remaining_ids))
    texts = [row[:2] for row in CLEAN_ROWS] + [
        (204, f"{generate_text(502)} [SECRET] {generate_text(503)}")
    ]
    assert_same_rows(
        stage_output.select("doc_id", "n_chars"), [(n, len(text)) for n, text in texts]
    )
    assert_same_rows([row[:5] for row in packed], expected_pieces(texts))
    assert_well_packed(packed, 2048)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name, stage):
    write_table(tmp_path, "benchmark", BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    data_dir = write_table(
        tmp_path, "documents", DOCUMENTS_SCHEMA, CLEAN_ROWS + EDGE_CASE_ROWS
    )
    rows = [row[:2] for row in CLEAN_ROWS] + EDGE_CASE_ROWS
    # A single letter is too short to be classified as an unknown language.
    accepted_texts = {row[1] for row in CLEAN_ROWS} | {
        generate_text(0, 40_000),
        generate_text(1),
        generate_text(2),
        "a",
        "b",
    }
    expected_by_stage = {
        "language_id": lambda: [row for row in rows if row[1] in accepted_texts],
        "near_dedup": lambda: [cluster[0] for cluster in cluster_duplicates(rows)],
        "packing": lambda: [piece[:2] for piece in expected_pieces(rows)],
    }
    result = stage(spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir)
    assert_same_rows(
        result.select(result.columns[:2]), expected_by_stage.get(name, lambda: rows)()
    )


def test_empty_table_passes_through_all_stages(spark, tmp_path):
    write_table(tmp_path, "benchmark", BENCHMARK_SCHEMA, [])
    assert corpus_pipeline.run(
        spark, write_table(tmp_path, "documents", DOCUMENTS_SCHEMA, [])
    ).isEmpty()


def test_unlabelled_corpus_is_kept_with_warning(spark, tmp_path, caplog):
    data_dir = write_table(
        tmp_path,
        "documents",
        DOCUMENTS_SCHEMA,
        [(1, generate_text(1)), (2, "123"), (3, None)],
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    assert_same_rows(
        corpus_pipeline.language_id(spark, docs, data_dir).select("doc_id"), [(1,)]
    )
    assert "no document has a language label" in caplog.text


def test_language_id_retains_nearly_all_clean_documents_across_sixty_languages(
    spark, tmp_path
):
    rng, rows = Random(0), []
    for lang in range(60):
        syllables = [
            "".join(map(rng.choice, ["bcdfghklmnprstvz", "aeiou"])) for _ in range(14)
        ]
        for _ in range(60):
            words = [
                "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(80)
            ]
            rows.append((len(rows), " ".join(words), f"invented {lang}"))
    data_dir = write_table(
        tmp_path, "documents", DOCUMENTS_SCHEMA, [*rows, (-1, FOREIGN_TEXTS[0] * 5)]
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    retained_ids = {
        row.doc_id
        for row in corpus_pipeline.language_id(spark, docs, data_dir).collect()
    }
    assert len(retained_ids) >= 0.998 * len(rows) and -1 not in retained_ids
