"""Build a blocklist of crawled URLs that have only ever served low-quality content."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_and,
    coalesce,
    col,
    lit,
    regexp_replace,
    size,
    sqrt,
)

from shiftledger.llm.text_measures import count_symbols, split_words
from shiftledger.llm.url_filter import canonicalize_url

MIN_WORDS = 40
MAX_SYMBOLS_PER_WORD = 0.5

# Matches boilerplate elements, comments and tags. An unclosed element or comment matches to the end
# of the page, so that no part of the page is scanned twice.
_MARKUP_PATTERN = r"(?is)<(head|script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>"


def find_junk_urls(pages: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return one `url` per canonical URL whose captures all have low-quality `html`.

    A capture is low quality if its visible text has fewer than `min_words` words (including null or
    empty pages), has a high symbol-to-word ratio, or is highly repetitive. URLs without a host are
    excluded, and no other column is read.
    """
    text = regexp_replace(coalesce(pages["html"], lit("")), _MARKUP_PATTERN, " ")
    extracted = pages.select(pages["url"], text.alias("text"))
    tokenized = extracted.withColumns(
        {
            "n_symbols": count_symbols(extracted.text),
            "words": split_words(extracted.text),
        }
    )
    n_words = size("words")
    n_distinct = size(array_distinct("words"))
    is_low_quality = (
        (n_words < min_words)
        | (col("n_symbols") > MAX_SYMBOLS_PER_WORD * n_words)
        | (n_distinct < 2 * sqrt(n_words))
    )
    captures_by_page = tokenized.groupBy(canonicalize_url(col("url")).alias("page"))
    page_quality = captures_by_page.agg(
        F.min("url").alias("url"), bool_and(is_low_quality).alias("is_junk")
    )
    return page_quality.filter("is_junk AND page IS NOT NULL").select("url")
