"""Named queries that take ``(spark, tables)`` and run the operators with production settings.

``tables`` is a directory containing ``documents``, ``labels`` and ``benchmark`` as
``NAME.parquet``. Queries return digests instead of texts or token ids, so results are cheap to
compare.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm.credentials import BASE_KINDS, find_credentials
from isotherm.llm.decontamination import benchmark_overlap
from isotherm.llm.exact import find_exact_duplicates
from isotherm.llm.language import fit_profiles, identify_languages
from isotherm.llm.lines import drop_common_lines
from isotherm.llm.packing import split_into_pieces, pack_pieces
from isotherm.llm.simhash import find_near_duplicates
from isotherm.llm.substrings import remove_repeated_spans
from isotherm.llm.token_files import read_tokens, write_tokens
from isotherm.llm.tokenization import tokenizer_file
from isotherm.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from isotherm.sources.files import literal
from isotherm.sources.scratch import create_scratch_folder

TOXICITY_THRESHOLD = 0.7
SEQUENCE_TOKENS = 2048
STREAM_VOCABULARY = "byte_bpe_50k.json"
PACKING_VOCABULARY = "word_bpe_49k.json"

_LOWERCASE_TRANSLATE_ARGS = f"'{ascii_uppercase}', '{ascii_lowercase}'"


def read_corpus_table(
    spark: SparkSession, tables: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet without enforcing a schema."""
    return spark.read.parquet(literal(f"{tables}/{name}.parquet"))


def simhash_components(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component.

    Documents are linked when the Hamming distance between their fingerprints is at most four.
    """
    components = find_near_duplicates(
        read_corpus_table(spark, tables), shingle_words=4, max_distance=4
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return components.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def common_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize each document after removing long lines shared by five or more documents."""
    cleaned_df = drop_common_lines(
        read_corpus_table(spark, tables), min_length=40, min_documents=5
    )
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned_df.select("doc_id", "n_lines", "n_dropped", digest)


COMMON_LINES_SQL = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (
    SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'), {_LOWERCASE_TRANSLATE_ARGS}) AS key
    FROM (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split)
),
common AS (
    SELECT key, max(doc_id) AS keeper FROM lines WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (keeper <> doc_id) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place)
                       FILTER (keeper IS NULL OR keeper = doc_id), '')) AS kept_sha256
FROM lines LEFT JOIN common USING (key) GROUP BY doc_id"""


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document for toxicity and flag the third held out from training."""
    scored_df = score_toxicity(
        read_corpus_table(spark, tables), toxicity_model(spark, tables)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", _in_fold(1, of=3).alias("held_out"), "score", predicted
    )


def token_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Write the token stream, then read back each document's offset, token count and checksum."""
    path = f"{create_scratch_folder(spark, 'tokens')}/stream"
    write_tokens(
        read_corpus_table(spark, tables),
        path,
        tokenizer_file(STREAM_VOCABULARY),
        end_id=0,
    )
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", _checksum())


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id as kept."""
    duplicates_df = find_exact_duplicates(
        read_corpus_table(spark, tables), keep="largest"
    )
    digest = F.lower(F.hex("sha256")).alias("text_sha256")
    return duplicates_df.select("doc_id", "keep_id", "group_size", "kept", digest)


EXACT_COPIES_SQL = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, sha256(lowered) AS text_sha256
FROM (SELECT doc_id, translate(coalesce(text, ''), {_LOWERCASE_TRANSLATE_ARGS}) AS lowered FROM documents)
WINDOW copies AS (PARTITION BY lowered)"""


def repeated_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings found in an earlier document."""
    n_removed = F.reduce(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return remove_repeated_spans(read_corpus_table(spark, tables), length=50).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return pack_pieces(
        pieces_with_checksums(read_corpus_table(spark, tables)).drop("ids"),
        SEQUENCE_TOKENS,
    )


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Count the words in each document covered by 13-grams that also occur in the benchmark."""
    docs = read_corpus_table(spark, tables)
    benchmark = read_corpus_table(spark, tables, "benchmark")
    return benchmark_overlap(docs, benchmark, window=13, min_percent=5).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language and flag the fifth held out when fitting the profiles."""
    docs = read_corpus_table(spark, tables)
    is_held_out = _in_fold(0, of=5)
    predictions = identify_languages(docs, fit_profiles(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def credential_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's secret counts by kind, and the spans of secrets and their linked parts.

    ``values_sha256`` is computed like ``base_sha256``, but each assignment's span covers only its
    value.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.concat_ws(",", formatted)

    def to_value_span(span: Column) -> Column:
        kind_order = F.array_position(F.lit(list(BASE_KINDS)), span.kind)
        return F.struct(span.value.alias("start"), kind_order, span.end, span.kind)

    value_spans = F.sort_array(F.transform(filter_spans(*BASE_KINDS), to_value_span))
    return find_credentials(read_corpus_table(spark, tables)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.sha2(format_spans(value_spans), 256).alias("values_sha256"),
    )


QUERIES = (
    simhash_components,
    common_lines,
    toxicity_scores,
    token_stream,
    exact_copies,
    repeated_spans,
    packed_sequences,
    benchmark_contamination,
    document_languages,
    credential_spans,
)


def toxicity_model(spark: SparkSession, tables: str) -> ToxicityModel:
    """Train the toxicity classifier on two thirds of the corpus labels."""
    train_labels = read_corpus_table(spark, tables, "labels").filter(~_in_fold(1, of=3))
    return fit_toxicity(read_corpus_table(spark, tables), train_labels)


def pieces_with_checksums(docs: DataFrame) -> DataFrame:
    """Split documents into pieces that fit a training sequence and checksum their token ids."""
    pieces = split_into_pieces(
        docs, tokenizer_file(PACKING_VOCABULARY), SEQUENCE_TOKENS, end_id=0
    )
    return pieces.select("*", _checksum())


def _checksum() -> Column:
    return F.crc32("ids").alias("ids_crc32")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` among ``of`` folds, or null if the id is null."""
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
