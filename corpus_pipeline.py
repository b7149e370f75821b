"""Turn raw documents into packed training sequences using the :mod:`isotherm.llm` operators.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory. Every
stage but the last filters ``docs`` without changing its columns. Null text is treated as empty,
rows with a null id are processed like any other, and empty input produces empty output.

``python corpus_pipeline.py TABLES OUT`` calls :func:`run_and_persist`, which is resumable.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm import queries
from isotherm.llm.decontamination import drop_contaminated
from isotherm.llm.exact import drop_exact_duplicates
from isotherm.llm.packing import pack_pieces
from isotherm.llm.rows import releasing_shuffles, materialize
from isotherm.llm.simhash import drop_near_duplicates
from isotherm.llm.toxicity import drop_toxic
from isotherm.session import build_session
from isotherm.sources.files import Files, literal


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a model trained on the corpus labels. Duplicates are treated alike."""
    return drop_toxic(
        docs, queries.toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep one row with the largest id."""
    return drop_exact_duplicates(docs, keep="largest")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per connected component of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Duplicates are treated alike."""
    benchmark = queries.read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark, window=13, min_percent=5)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document chunk, including duplicates, with its sequence position and ``ids``."""
    packed = pack_pieces(queries.pieces_with_checksums(docs), queries.SEQUENCE_TOKENS)
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = queries.read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def run_and_persist(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Run the pipeline like :func:`run`, persisting each stage's result to ``output/N_NAME``.

    Each result is published atomically. A rerun resumes from the latest completed stage, so
    earlier results may be expired. An output directory is tied to one corpus and rejects any other.
    """
    files = Files(spark)
    _register_output_corpus(files, output, files.qualified(sf_dir))
    paths = [
        f"{output}/{stage_no}_{name}" for stage_no, (name, _) in enumerate(STAGES, 1)
    ]
    n_completed = max(
        (stage_no for stage_no, path in enumerate(paths, 1) if files.exists(path)),
        default=0,
    )
    docs = (
        _read_parquet(spark, paths[n_completed - 1])
        if n_completed
        else queries.read_corpus_table(spark, sf_dir)
    )
    for path, (_, stage) in zip(paths[n_completed:], STAGES[n_completed:]):
        stage_output = stage(spark, docs, sf_dir)
        with files.publishing(path) as staging_dir, releasing_shuffles(spark):
            stage_output.write.parquet(staging_dir, mode="append", compression="zstd")
        docs = _read_parquet(spark, path)
    return docs


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run and persist the pipeline in the given session or a new one, then print summary counts."""
    parser = argparse.ArgumentParser(
        description="From raw documents to training sequences."
    )
    parser.add_argument(
        "tables", help="the folder that holds the corpus's tables as NAME.parquet"
    )
    parser.add_argument(
        "output", help="the folder of the stages' results; a rerun resumes there"
    )
    options = parser.parse_args(argv)
    packed = run_and_persist(spark or build_session(), options.tables, options.output)
    totals = (
        F.count_if(F.col("piece") == 0),
        F.sum("length"),
        F.count_if(F.col("offset") == 0),
    )
    n_documents, n_tokens, n_sequences = packed.agg(*map(F.zeroifnull, totals)).first()
    print(
        f"{n_documents} documents with {n_tokens} tokens fill {n_sequences} sequences"
    )


def _register_output_corpus(files: Files, output: str, corpus_path: str) -> None:
    marker_path = f"{output}/_corpus"
    if not files.exists(corpus_path):
        raise FileNotFoundError(f"Input path does not exist: {corpus_path}")
    if not files.exists(marker_path):
        files.write_text(marker_path, corpus_path)
    if (registered_path := files.read_text(marker_path)) != corpus_path:
        raise ValueError(
            f"{output} holds the results for {registered_path}, not for {corpus_path}"
        )


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(literal(path))


if __name__ == "__main__":
    main()
