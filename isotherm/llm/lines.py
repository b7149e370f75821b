"""Removing the lines that many documents share, such as menus, notices and licences.

Only built-in functions are used. Lines travel as hashes with their positions, and each text is
shuffled once, whole, to meet the positions that it loses.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.llm.rows import ROW_KEY, materialize, select_text_columns
from isotherm.operators.layout import deterministic_salt, hint_shuffle_join

_WHITE_SPACE = " \t\n\x0b\x0c\r"


def drop_common_lines(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """``doc_id, text, n_lines, n_dropped`` for each row, with the common lines gone from the text.

    Lines are compared without the ASCII white space at their ends and with A-Z in lower case. One
    of at least ``min_length`` code points that ``min_documents`` different ids hold is dropped
    everywhere but in the largest of them, where all its repeats stay.

    A null or empty text is one empty line, and a text that loses every line becomes empty. Rows
    that share an id count as one document, and each gets its own result. Rows with a null id
    count as no document, and lose the lines that others make common.
    """
    rows = select_text_columns(docs)
    lines = materialize(_hash_lines(rows, min_length), "lines")
    losses = _find_positions_to_drop(lines, min_documents)
    split = rows.join(hint_shuffle_join(losses), ROW_KEY, "left").select(
        "doc_id",
        F.split("text", "\n").alias("lines"),
        F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"),
    )
    positions = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    kept = F.transform(positions, lambda position: F.col("lines")[position])
    return split.select(
        "doc_id",
        F.concat_ws("\n", kept).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"),
    )


def ascii_lower(text: Column) -> Column:
    """The text with A-Z in lower case and all other letters as they are."""
    is_ascii = F.octet_length(text) == F.length(text)
    by_character = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(by_character)


def _hash_lines(rows: DataFrame, min_length: int) -> DataFrame:
    """Each line that is long enough, as 128 bits of the SHA-256 of its normal form."""
    stripped = F.btrim("line", F.lit(_WHITE_SPACE))
    line_hash = F.unhex(F.substring(F.sha2(ascii_lower(F.col("line")), 256), 1, 32))
    return (
        rows.select(
            ROW_KEY, F.posexplode(F.split("text", "\n")).alias("position", "line")
        )
        .withColumn("line", stripped)
        .filter(F.length("line") >= min_length)
        .select(ROW_KEY, "position", line_hash.alias("line_hash"))
    )


def _find_positions_to_drop(lines: DataFrame, min_documents: int) -> DataFrame:
    """The positions that each row loses.

    A line's holders are dealt into shares by their id. Distinct counts of the shares then add up,
    and a line that most documents hold is counted and joined by all tasks.
    """
    doc_id = F.col(ROW_KEY)["doc_id"]
    shares = lines.withColumn("share", deterministic_salt(lines, doc_id))
    line = Window.partitionBy("line_hash")
    common = (
        shares.groupBy("line_hash", "share")
        .agg(F.count_distinct(doc_id).alias("holders"), F.max(doc_id).alias("keeper"))
        .withColumns(
            {
                "holders": F.sum("holders").over(line),
                "keeper": F.max("keeper").over(line),
            }
        )
        .filter(F.col("holders") >= min_documents)
    )
    return (
        shares.join(hint_shuffle_join(common), ["line_hash", "share"])
        .filter(~doc_id.eqNullSafe(F.col("keeper")))
        .groupBy(ROW_KEY)
        .agg(F.collect_set("position").alias("dropped"))
    )
