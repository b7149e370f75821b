"""Small synthetic corpora for tests."""

import random

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
# Column names that the operators also use internally.
COLLIDING_COLUMNS = [
    "row_key",
    "share",
    "fingerprint",
    "kept",
    "score",
    "lines",
    "spans",
    "length",
    "count",
]

_SYLLABLES = "an be chi do en fa gu hel im jo ka lu mé no ör pa qui ro su ti".split()


def generate_text(seed, n_words):
    """Generate random pseudo-word text with a few sentences per line."""
    rng = random.Random(seed)
    separators = [" "] * 16 + [", ", ". ", ".\n"]
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return "".join(word + rng.choice(separators) for word in words).strip()


def make_edge_case_rows():
    """Return exact, near and partial duplicates, plus null, repeated and extreme IDs and texts."""
    base_text = generate_text(1, 300)
    notice = "This notice is long enough to count as a line of its own"
    rows = [
        (7, base_text),
        (3, base_text.replace("an", "AN")),
        (90, base_text.replace("mé", "MÉ", 1)),
        (91, base_text + " postscript"),
        (None, base_text),
        (None, generate_text(2, 40)),
        (None, None),
        *[(10, generate_text(3, 60))] * 3,
        (10, generate_text(4, 60) + " " + generate_text(3, 60)[:120]),
        (11, None),
        (12, ""),
        (13, " \t\n\x0b\x0c\r"),
        (14, "one"),
        (15, "one two three "),
        (
            16,
            "İstanbul ΟΔΟΣ ǅ é \U0001f600\U0001f600 \x00 中文 it's <|endoftext|>!  a\n\n b ;",
        ),
        (-(2**63), generate_text(5, 30)),
        (2**63 - 2, generate_text(5, 30)),
        (20, f"{generate_text(6, 30_000)} {base_text[100:400]}"),
        (21, "a" * 3000),
        (22, "b" + "a" * 70_000 + "b" + "a" * 49),
    ]
    boilerplate = f"\n {notice}\t\n{notice.upper()}"
    return rows + [(30 + n, generate_text(n + 10, 20) + boilerplate) for n in range(6)]


def make_documents_df(spark, rows):
    """Build a DataFrame with up to three partitions and extra columns to expose name collisions."""
    schema = ", ".join(
        [DOCUMENTS_SCHEMA, *(f"{name} string" for name in COLLIDING_COLUMNS)]
    )
    extended_rows = [(*row, *[None, "extra"] * 4, "extra") for row in rows]
    return make_df(spark, schema, extended_rows).coalesce(3)


def sort_rows(rows):
    """Return rows as sorted tuples for order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)
