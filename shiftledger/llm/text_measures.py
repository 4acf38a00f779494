"""Column expressions for text metrics, each running in roughly linear time in the text length."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    explode,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shiftledger.llm.corpus import let

# In Java regexes, whitespace is only the space and the control characters 9 to 13.
WORD_PATTERN = r"\S+"
SYMBOL_PATTERN = "[#*$%&|<>]"


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def explode_bigrams(words: Column) -> Column:
    """Explode into (`word`, `next`) rows. The last `next` is null; no words give one all-null row."""
    return inline_outer(arrays_zip(words, _slice_from(words, 2))).alias("word", "next")


def count_symbols(text: Column) -> Column:
    """Count the characters that are typical of markup and spam."""
    return regexp_count(text, lit(SYMBOL_PATTERN))


def count_duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines)))


def add_repeated_word_count(df: DataFrame, width: int) -> DataFrame:
    """Add `n_repeat_words`: the number of `words` covered by a repeated window of `width` words.

    Windows are compared by 64-bit hash and sorted only if there are duplicates. Each step is a
    separate column because Spark does not generate code for expressions in higher-order functions.
    """
    word_hashes = transform("words", lambda word: xxhash64(word))
    n_windows = greatest(size("words") - width + 1, lit(0))
    window_hashes = F.slice(
        let(word_hashes, lambda hashes: _window_hashes(hashes, width)), 1, n_windows
    )
    indexed_windows = arrays_zip("hash", sequence(lit(1), size("hash")).alias("start"))
    has_duplicates = size(array_distinct("hash")) < size("hash")
    n_repeated = coalesce(
        _count_covered_words(_repeated_window_starts(col("in_order")), width), lit(0)
    )
    # A one-element explode stops the optimizer from inlining every step into a later filter's lambdas.
    repeat_count = explode(array(n_repeated.cast("bigint")))
    return (
        df.withColumn("hash", window_hashes)
        .withColumn("in_order", when(has_duplicates, sort_array(indexed_windows)))
        .select(*df.columns, repeat_count.alias("n_repeat_words"))
    )


def _window_hashes(hashes: Column, width: int) -> Column:
    """Hash each window as the XOR of its position-shifted word hashes, using recursive doubling."""

    def combine_hashes(left: Column, right: Column, offset: int) -> Column:
        return zip_with(
            left,
            _slice_from(right, offset + 1),
            lambda a, b: a.bitwiseXOR(shiftleft(b, offset)),
        )

    if width == 1:
        return hashes
    if width % 2:
        return combine_hashes(_window_hashes(hashes, width - 1), hashes, width - 1)
    return let(
        _window_hashes(hashes, width // 2),
        lambda half: combine_hashes(half, half, width // 2),
    )


def _slice_from(values: Column, start: int) -> Column:
    return F.slice(values, start, size(values))


def _repeated_window_starts(sorted_windows: Column) -> Column:
    """Return the ascending start positions of windows whose hash equals a neighbour's."""

    def is_repeated(window: Column, i: Column) -> Column:
        prev_window = get(sorted_windows, i - 1)
        next_window = get(sorted_windows, i + 1)
        return (window["hash"] == prev_window["hash"]) | (
            window["hash"] == next_window["hash"]
        )

    return sort_array(F.filter(sorted_windows, is_repeated)["start"])


def _count_covered_words(starts: Column, width: int) -> Column:
    def add_window(acc: Column, start: Column) -> Column:
        total = acc["total"] + least(start - acc["start"], lit(width))
        return struct(total.alias("total"), start.alias("start"))

    initial_value = struct(lit(0).alias("total"), lit(-width).alias("start"))
    return aggregate(starts, initial_value, add_window)["total"]
