"""Filter documents by heuristics and similarity to trusted text, using only built-in Spark functions.

Unigrams and bigrams are hashed into a fixed number of buckets, as in Xie et al., "Data selection for
language models via importance resampling" (2023). The trusted text and the raw corpus each define a
multinomial over the buckets, and a document's score is its mean log-likelihood ratio per n-gram.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    log,
    pmod,
    rint,
    size,
    stack,
    when,
    xxhash64,
)

from shiftledger.llm.corpus import (
    DOCUMENT_KEY,
    deduplicate_texts,
    join_on_document_key,
    select_keyed_texts,
    materialize,
    text_or_empty,
)
from shiftledger.llm.text_measures import (
    count_duplicate_lines,
    count_symbols,
    explode_bigrams,
    add_repeated_word_count,
    split_words,
)

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
N_BUCKETS = 1 << 16
PSEUDO_COUNT = 5.0
# Text equally likely under both distributions scores 0, so only clear evidence rejects a document.
MIN_SCORE = -0.1

# Log ratios are stored as integer multiples of this, so their sums don't depend on row order.
_RESOLUTION = 1e-4


@dataclass(frozen=True)
class QualityModel:
    """A materialized table of the log `ratio` of trusted to raw probability for each `bucket`.

    `languages` maps each hashed `lang` to `is_modelled`, which is true if it has trusted text.
    """

    ratios: DataFrame
    languages: DataFrame
    n_buckets: int

    def attach(self, df: DataFrame, ngram_hash: Column, output_col: str) -> DataFrame:
        """Add the log ratio of `ngram_hash` as `output_col`. `n_buckets` bounds the broadcast size."""
        lookup = broadcast(self.ratios.withColumnRenamed("ratio", output_col))
        bucketed_df = df.withColumn("bucket", _hash_bucket(ngram_hash, self.n_buckets))
        return (
            bucketed_df.join(lookup, "bucket", "left")
            .drop("bucket")
            .fillna(0, [output_col])
        )


def build_labelled_corpus(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Build a training corpus in which texts labelled `quality` 1 and not `toxic` are trusted.

    Texts are deduplicated across ids and repeated rows, since duplication alone would otherwise make
    a text look unlike trusted text. A text is trusted if any of its duplicates is.
    """
    trusted_labels = labels.filter("quality = 1 AND NOT toxic <=> 1")
    trusted_hashes = (
        select_keyed_texts(docs)
        .join(trusted_labels, "doc_id", "left_semi")
        .select("text_hash")
        .distinct()
    )
    trusted_flags = materialize(trusted_hashes.withColumn("is_trusted", lit(True)))
    flagged_df = deduplicate_texts(docs, "lang").join(
        trusted_flags.lookup, "text_hash", "left"
    )
    return flagged_df.select("text", "lang", lit(True).alias("is_raw"), "is_trusted")


def build_paired_corpus(raw_df: DataFrame, trusted_df: DataFrame) -> DataFrame:
    """Build a training corpus from separate tables of raw and trusted texts."""
    return raw_df.selectExpr(
        "text", "lang", "true AS is_raw", "false AS is_trusted"
    ).union(trusted_df.selectExpr("text", "lang", "false", "true"))


def fit_quality_model(
    corpus: DataFrame, n_buckets: int = N_BUCKETS, pseudo_count: float = PSEUDO_COUNT
) -> QualityModel:
    """Fit on all n-grams of a labelled or paired corpus. Each task shuffles one row per bucket.

    Raw text is reweighted to the language distribution of the trusted text, so a language's scores
    don't depend on how much of it was labelled; null counts as a language. Raw counts are scaled to
    the trusted total, then both are smoothed with `pseudo_count`, which keeps sparse buckets near 0.
    With no trusted words, every log ratio is 0.

    A language with no trusted text gets the mean weight. Its distinctive n-grams occur only in raw
    text, so its scores can't separate junk from prose and the model isn't used to filter it.
    """
    lang_hashed_df = corpus.withColumn("lang", xxhash64("lang"))
    language_weights = _compute_language_weights(lang_hashed_df)
    ngrams = (
        lang_hashed_df.join(language_weights, "lang")
        .select(
            "is_raw",
            "is_trusted",
            "weight",
            split_words(text_or_empty(corpus)).alias("words"),
        )
        .select("is_raw", "is_trusted", "weight", explode_bigrams(col("words")))
        .select("*", stack(lit(2), *_ngram_hashes()).alias("ngram"))
        .filter("ngram IS NOT NULL")
    )
    count_exprs = expr("count_if(is_trusted) AS trusted"), expr(
        "sum(IF(is_raw, weight, 0)) AS raw"
    )
    bucket = _hash_bucket(col("ngram"), n_buckets).alias("bucket")
    counts = materialize(ngrams.groupBy(bucket).agg(*count_exprs)).rows
    scale = (
        counts.selectExpr("try_divide(sum(trusted), double(sum(raw * 1.0)))").first()[0]
        or 0
    )
    log_ratio = log(
        (col("trusted") + pseudo_count) / (col("raw") * scale + pseudo_count)
    )
    quantized_ratio = rint(log_ratio / _RESOLUTION).cast("bigint").alias("ratio")
    return QualityModel(
        counts.select("bucket", quantized_ratio),
        language_weights.drop("weight"),
        n_buckets,
    )


def _compute_language_weights(corpus: DataFrame) -> DataFrame:
    """Return an integer `weight` per language, proportional to its ratio of trusted to raw bytes.

    A language with no trusted bytes falls back to the corpus-wide ratio.
    """
    byte_sums = (
        expr(f"sum(IF(is_{subset}, octet_length(text), 0)) AS {subset}")
        for subset in ("trusted", "raw")
    )
    bytes_by_lang = materialize(corpus.groupBy("lang").agg(*byte_sums))
    lang_ratio = expr("try_divide(nullif(trusted, 0), raw)")
    max_ratio, mean_ratio = bytes_by_lang.rows.agg(
        F.max(lang_ratio), expr("try_divide(sum(trusted), sum(raw))")
    ).first()
    weight = ceil(
        coalesce(lang_ratio, lit(mean_ratio or 1))
        / (max_ratio or mean_ratio or 1)
        / _RESOLUTION
    )
    return bytes_by_lang.lookup.select(
        "lang", weight.alias("weight"), expr("trusted > 0 AS is_modelled")
    )


def evaluate_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return each document's `doc_id`, metrics, `base_failed`, `kept`, `score` and `is_modelled`.

    A document fails the base rules if it has under 10 words (including null or empty text), or over
    20% of its words in repeated 5-word windows. Otherwise it is kept if it scores at least
    `min_score`. Languages with no trusted text aren't modelled, so only the base rules apply. Each
    row is evaluated on its own `text` and `lang`, so identical rows get identical results.
    """
    return _compute_quality_metrics(docs, model, min_score).drop("text_hash")


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as `kept`, with all their columns."""
    rejected_keys = (
        _compute_quality_metrics(docs, model, min_score)
        .filter("NOT kept")
        .select(*DOCUMENT_KEY)
    )
    return join_on_document_key(docs, materialize(rejected_keys).lookup, "left_anti")


def _compute_quality_metrics(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Compute each document's metrics and score by aggregating over exploded words.

    Spark generates code for this aggregation, whereas higher-order array functions are interpreted.
    A document's words are aggregated within its task, so only one row per document is shuffled.
    """
    keyed_df = select_keyed_texts(docs, xxhash64(docs["lang"]).alias("lang"))
    tokenized_df = keyed_df.join(model.languages, "lang", "left").select(
        *DOCUMENT_KEY,
        expr("is_modelled IS TRUE AS is_modelled"),
        count_symbols(col("text")).cast("bigint").alias("n_symbols"),
        count_duplicate_lines(col("text")).cast("bigint").alias("n_dup_lines"),
        split_words(col("text")).alias("words"),
    )
    metrics_df = add_repeated_word_count(tokenized_df, REPEAT_WINDOW).withColumn(
        "n_words", size("words").cast("bigint")
    )
    group_cols = metrics_df.drop("words").columns
    bigrams_df = metrics_df.select(*group_cols, explode_bigrams(col("words")))
    unigram_hash, bigram_hash = _ngram_hashes()
    aggregated_df = (
        model.attach(
            model.attach(bigrams_df, unigram_hash, "unigram"), bigram_hash, "bigram"
        )
        .groupBy(*group_cols)
        .agg(
            count_if(isnull("next")).alias("n_copies"),
            F.sum(length("word")).alias("chars"),
            expr("sum(unigram + bigram) AS ratio"),
        )
    )
    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeated > MAX_REPEAT_PERCENT * n_words
    )
    score = expr("ratio div n_copies") * _RESOLUTION / greatest(2 * n_words - 1, lit(1))
    return aggregated_df.withColumn(
        "copy", expr("explode(sequence(1, n_copies))")
    ).select(
        *DOCUMENT_KEY,
        "n_words",
        expr("coalesce(chars div n_copies, 0) AS word_chars"),
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & ((score >= min_score) | ~col("is_modelled"))).alias("kept"),
        score.alias("score"),
        "is_modelled",
    )


def _ngram_hashes() -> tuple[Column, Column]:
    """Return case-sensitive hashes of the unigram `word` and, if present, its bigram with `next`."""
    return (
        when(isnotnull("word"), xxhash64("word")),
        when(isnotnull("next"), xxhash64("word", "next")),
    )


def _hash_bucket(ngram_hash: Column, n_buckets: int) -> Column:
    return pmod(ngram_hash, lit(n_buckets)).cast("int")
