"""End-to-end tests for the corpus pipeline and for behaviour shared by all corpus queries."""

import duckdb
import pytest

import corpus_pipeline
from editscreen.llm import queries, queries_sql
from editscreen.llm.tasks import create_local_dataframe
from editscreen.sources.scratch import materialize
from tests.llm import corpus
from tests.support import assert_same_rows

SCHEMAS = {
    "documents": corpus.DOCUMENTS_SCHEMA,
    "pages": corpus.PAGES_SCHEMA,
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}


def write_tables(spark, data_dir, **rows_by_table):
    for name, schema in SCHEMAS.items():
        create_local_dataframe(spark, rows_by_table.get(name, []), schema).coalesce(
            1
        ).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty_corpus"))


def test_each_stage_removes_only_targeted_documents(spark, tmp_path):
    languages = list(corpus.SYLLABLES)
    clean_rows = [
        (n, corpus.generate_text(n, 40 + 20 * n, languages[n % 4]), languages[n % 4])
        for n in range(80)
    ]
    # Low-quality rows are synthetic corrupted prose. Symbol-only rows are labelled good so they reach the second stage.
    low_quality_rows = [
        (n, corpus.generate_text(n, 90).replace(" ", "$$$ "), "aa")
        for n in range(100, 130)
    ]
    symbol_rows = [
        (n, corpus.generate_text(n, 90, syllables="←↑→↓★☆♠♣"), None)
        for n in range(200, 208)
    ]
    duplicate_rows = [
        (300, *clean_rows[3][1:]),
        (301, clean_rows[76][1].upper().replace("\n", " ").lower(), "aa"),
        clean_rows[5],
    ]
    labels = [
        (n, int(not 100 <= n < 130), 0)
        for n in [*range(60), *range(100, 120), *range(200, 208)]
    ]
    data_dir = write_tables(spark, tmp_path, labels=labels)
    rows = [
        *clean_rows,
        *low_quality_rows,
        *symbol_rows,
        *duplicate_rows,
        (400, None, "aa"),
        (401, "", None),
        (None, corpus.generate_text(402, 90), None),
    ]
    rows.append((500, corpus.generate_text(500, 60_000, "bb"), "bb"))
    documents_df = corpus.with_clashing_columns(
        corpus.make_documents_df(spark, rows),
        "score",
        "lang_pred",
        "fingerprint",
        "offset",
    )

    final_ids = [*range(80), 500, None]
    expected_ids_by_stage = [
        [*final_ids, 300, 301, 5, *range(200, 208)],
        [*final_ids, 300, 301, 5],
        final_ids,
    ]
    *filter_stages, (_, final_stage) = corpus_pipeline.STAGES
    for (_, stage), expected_ids in zip(
        filter_stages, expected_ids_by_stage, strict=True
    ):
        filtered_df = materialize(stage(spark, documents_df, data_dir))
        assert filtered_df.dtypes == documents_df.dtypes
        assert_same_rows(filtered_df.select("doc_id"), zip(expected_ids))
        documents_df = filtered_df
    assert_same_rows(
        final_stage(spark, documents_df, data_dir).filter("piece = 0").select("doc_id"),
        zip(final_ids),
    )


def test_cli_packs_documents_into_nearly_full_sequences(
    spark, small_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "sys.argv",
        ["corpus_pipeline.py", "--tables", small_tables, "--output", str(tmp_path)],
    )
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    corpus_pipeline.main()
    lengths = [
        len(row.token_ids) // 4
        for row in spark.read.parquet(f"{tmp_path}/v000001").collect()
    ]
    assert (
        len(lengths) > 20
        and max(lengths) <= 2048
        and sum(lengths) > 0.9 * 2048 * len(lengths)
    )


@pytest.mark.parametrize("query", [*queries.QUERIES, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_exact_neighbours_match_reference_sql(spark, medium_tables):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW embeddings AS FROM read_parquet('{medium_tables}/embeddings.parquet')"
        )
        expected = conn.sql(queries_sql.QUANTIZED_TOP_K_SQL).fetchall()
    result_df = queries.exact_neighbours(spark, medium_tables)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(result_df, expected)
