"""Small test corpora. All text, including anything that resembles personal data, is synthetic."""

import random
import re
import string
from collections import Counter

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "text_hash",
    "fingerprint",
    "count",
    "row",
    "rank",
    "rate",
    "copy",
    "document",
    "draw",
    "first",
    "score",
    "kept",
    "start",
    "bucket",
    "shard",
    "is_first",
    "is_training",
    "mass",
    "with.dot",
)

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = ("ka", "lo", "mi", "nu", "pe", "ra", "si", "tö", "vé", "zu", "ban", "dor")
_VOCABULARY = [
    a + b + c for c in ("", *_SYLLABLES) for b in _SYLLABLES for a in _SYLLABLES
]
_FREQUENCIES = [1 / rank for rank in range(1, len(_VOCABULARY) + 1)]


def prose(seed, n_words=80):
    """Generate a single line of sentences from synthetic, Zipf-distributed words."""
    rng = random.Random(str(seed))
    words = rng.choices(_VOCABULARY, _FREQUENCIES, k=n_words)
    return (
        " ".join(word + "." * (rng.random() < 0.12) for word in words).rstrip(".") + "."
    )


def lower(text):
    """Lowercase ASCII letters only, treating None as an empty string."""
    return (text or "").translate(_TO_LOWER)


def split_words(text):
    """Split text into tokens on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows(first_id=1000):
    """Return rows with nulls, empty and very long texts, unusual characters, and duplicate ids and rows."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "one",
        "ÉCOLE École İstanbul ΣΟΦΟΣ straße e\u0301 😀 日本語 a\u00a0b \x00 \x1c x\u2028y",
        "\n\nline\r\n\nline\r\n",
        prose("long", 30_000),
        "x" * 50_000,
        "echo " * 3000,
    ]
    rows = list(enumerate(texts, first_id))
    shared_id = first_id + 100
    duplicate_row_id = first_id + 101
    rows += [
        (shared_id, prose("tie a")),
        (shared_id, prose("tie b")),
        *[(duplicate_row_id, prose("twice"))] * 2,
    ]
    return [
        *rows,
        (None, prose("no id")),
        (None, None),
        (-5, prose("low")),
        (2**62, prose("high")),
    ]


def create_documents_df(spark, rows, num_partitions=3):
    """Create a DataFrame from (id, text[, source]) rows, adding columns with conflicting names."""
    full_rows = [
        (row[0], row[1], None, (*row, None)[2], row[1] and len(row[1]) or None)
        for row in rows
    ]
    extra_columns = (f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    df = spark.createDataFrame(
        spark.sparkContext.parallelize(full_rows, num_partitions), SCHEMA
    )
    return df.selectExpr("*", *extra_columns)


def to_multiset(df, *columns):
    """Collect the given columns (all by default) as a multiset of tuples."""
    return Counter(tuple(row) for row in df.select(*(columns or ["*"])).collect())
