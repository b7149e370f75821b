"""Test the named corpus queries and the pipeline on sample and synthetic tables."""

import re
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

import corpus_pipeline
from isotherm.llm import queries
from isotherm.llm.__main__ import main
from isotherm.llm.rows import materialize
from isotherm.llm.tokenization import tokenizer_file
from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.llm.corpora import (
    make_edge_case_rows,
    sort_rows,
    make_documents_df,
    generate_text,
)
from tests.support import make_arrow_table

pytestmark = pytest.mark.usefixtures("vocabularies")

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string",
    "labels": "doc_id bigint, toxic int",
    "benchmark": "item_id bigint, text string",
}


def write_corpus(directory, **tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())),
            directory / f"{name}.parquet",
        )
    return str(directory)


def table(tables_dir, name="documents", columns=("doc_id", "text")):
    selected = pq.read_table(f"{tables_dir}/{name}.parquet").select(columns)
    return list(zip(*selected.to_pydict().values()))


@pytest.mark.parametrize("query", [*queries.QUERIES, corpus_pipeline.run])
def test_empty_tables_give_empty_results(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("query", [queries.common_lines, queries.credential_spans])
def test_native_queries_use_no_python_udfs(
    spark, small_tables, monkeypatch, capsys, query
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    query(spark, small_tables).explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") == 2
    assert not re.search("Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", plans)


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.common_lines, queries.COMMON_LINES_SQL),
        (queries.exact_copies, queries.EXACT_COPIES_SQL),
    ],
    ids=["lines", "copies"],
)
def test_query_matches_reference_sql(spark, small_tables, query, statement):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{small_tables}/documents.parquet").create_view("documents")
        expected = conn.sql(statement)
        result = query(spark, small_tables)
        assert result.columns == expected.columns
        assert sort_rows(result.collect()) == sort_rows(expected.fetchall())


def test_cli_writes_query_result(spark, tmp_path):
    tables_dir = write_corpus(tmp_path, documents=[(1, "a\nb", None)])
    main(["common_lines", tables_dir, f"{tmp_path}/out"], spark)
    assert sort_rows(spark.read.parquet(f"{tmp_path}/out").collect()) == [
        (1, 2, 0, sha256("a\nb"))
    ]


@pytest.mark.parametrize("query", [queries.packed_sequences, queries.repeated_spans])
def test_result_is_unchanged_after_shuffle_output_loss(spark, small_tables, query):
    result = query(spark, small_tables)
    before = sort_rows(result.collect())
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sort_rows(result.collect()) == before


def test_simhash_components(spark, small_tables):
    components = brute_force.components(table(small_tables))
    expected = [
        (doc_id, f"{fingerprint:016x}", root)
        for doc_id, fingerprint, root in components
    ]
    assert sort_rows(
        queries.simhash_components(spark, small_tables).collect()
    ) == sort_rows(expected)


def test_token_stream(spark, small_tables):
    doc_ids, texts = zip(*sorted(table(small_tables)))
    start, expected = 0, []
    vocabulary = tokenizer_file(queries.STREAM_VOCABULARY)
    for doc_id, ids in zip(doc_ids, brute_force.token_ids(texts, vocabulary)):
        expected.append((doc_id, start, len(ids), brute_force.crc32(ids)))
        start += len(ids)
    assert sort_rows(queries.token_stream(spark, small_tables).collect()) == sort_rows(
        expected
    )


def test_repeated_spans(spark, small_tables):
    expected = [
        (doc_id, n_bytes, n_bytes - len(deduplicated), len(spans), sha256(deduplicated))
        for doc_id, n_bytes, spans, deduplicated in brute_force.remove_repeated_substrings(
            table(small_tables)
        )
    ]
    assert sort_rows(
        queries.repeated_spans(spark, small_tables).collect()
    ) == sort_rows(expected)


def test_benchmark_contamination(spark, small_tables):
    items = table(small_tables, "benchmark", ("item_id", "text"))
    expected = [
        (*counts, len(matches), sha256(",".join(matches)), contaminated)
        for *counts, matches, contaminated in brute_force.overlap(
            table(small_tables), items
        )
    ]
    assert sort_rows(
        queries.benchmark_contamination(spark, small_tables).collect()
    ) == sort_rows(expected)


def test_credential_spans(spark, small_tables):
    texts = dict(table(small_tables))
    for row in queries.credential_spans(spark, small_tables).collect():
        spans = brute_force.find_standalone_secrets(texts.pop(row.doc_id))
        formatted_spans = [":".join(map(str, span)) for span in spans]
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert list(row[1:5]) == [*counts, sha256(",".join(formatted_spans))]
        assert set(formatted_spans) <= set(row.spans.split(","))
    assert not texts


def test_identifies_language_of_held_out_documents(spark, medium_tables):
    labels = dict(table(medium_tables, columns=("doc_id", "lang")))
    result = queries.document_languages(spark, medium_tables).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in result
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in result if row.held_out]
    assert len(result) == len(labels) and sum(is_correct) >= 0.95 * len(is_correct)


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, medium_tables
):
    labels = dict(table(medium_tables, "labels", ("doc_id", "toxic")))
    result = queries.toxicity_scores(spark, medium_tables).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in result
    )
    clean_preds, toxic_preds = (
        [
            row.predicted
            for row in result
            if row.held_out and labels.get(row.doc_id) == label
        ]
        for label in (0, 1)
    )
    assert sum(clean_preds) <= 0.02 * len(clean_preds) and sum(
        toxic_preds
    ) >= 0.5 * len(toxic_preds)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # The insult and the benchmark item are synthetic test data.
    training_rows = [
        (n, generate_text(n, 30) + " grumbox" * (n % 4 == 0)) for n in range(100, 180)
    ]
    tables_dir = write_corpus(
        tmp_path,
        documents=[(*row, None) for row in training_rows],
        labels=[(n, int(n % 4 == 0)) for n, _ in training_rows],
        benchmark=[(1, generate_text(101, 30))],
    )
    docs = make_documents_df(spark, training_rows + make_edge_case_rows())
    columns, rows, dropped_by_stage = (
        docs.columns,
        sort_rows(docs.select("doc_id").collect()),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables_dir), name)
        assert docs.columns == columns
        remaining = sort_rows(docs.select("doc_id").collect())
        dropped_by_stage[name] = {
            row[0] for row in rows if rows.count(row) > remaining.count(row)
        }
        rows = remaining
    assert dropped_by_stage == {
        "toxicity": set(range(100, 180, 4)),
        "exact_dedup": {3, 10, 11, -(2**63), None},
        "near_dedup": {13, 90, 91},
        "decontamination": {101},
    }
    pieces = corpus_pipeline.packing(spark, docs, tables_dir).collect()
    assert sort_rows((row.doc_id,) for row in pieces if row.piece == 0) == rows
    assert all(zlib.crc32(row.ids) == row.ids_crc32 for row in pieces)


def test_failed_pipeline_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    def failing_stage(spark, docs, tables_dir):
        return docs.where(F.raise_error("crash made up for the test").isNull())

    rows = [
        (1, generate_text(1, 40), None),
        (2, generate_text(1, 40), None),
        (3, generate_text(3, 40), None),
    ]
    tables_dir = write_corpus(tmp_path, documents=rows)
    output_dir = tmp_path / "the [results]"
    original_stages = corpus_pipeline.STAGES
    failing_stages = [(name, failing_stage) for name, _ in original_stages]

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", original_stages[:2] + failing_stages[2:]
    )
    with pytest.raises(Exception, match="crash made up"):
        corpus_pipeline.run_and_persist(spark, tables_dir, str(output_dir))
    assert sorted(path.name for path in output_dir.iterdir() if path.is_dir()) == [
        "1_toxicity",
        "2_exact_dedup",
    ]

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", failing_stages[:2] + original_stages[2:]
    )
    pieces = corpus_pipeline.run_and_persist(spark, tables_dir, str(output_dir)).select(
        "doc_id", "ids"
    )
    vocabulary = tokenizer_file(queries.PACKING_VOCABULARY)
    ids = brute_force.token_ids([text for _, text, _ in rows[1:]], vocabulary)
    assert sort_rows(pieces.collect()) == sort_rows(
        zip([2, 3], map(brute_force.packed, ids))
    )

    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages)
    corpus_pipeline.main([f"{tables_dir}/", str(output_dir)], spark)
    assert (
        f"2 documents with {sum(map(len, ids))} tokens fill 1 "
        in capsys.readouterr().out
    )
    with pytest.raises(ValueError, match="holds the results for"):
        corpus_pipeline.run_and_persist(spark, str(output_dir), str(output_dir))


def test_missing_corpus_fails_without_creating_output(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        corpus_pipeline.run_and_persist(spark, f"{tmp_path}/absent", f"{tmp_path}/out")
    assert not list(tmp_path.iterdir())
