"""Pipeline that turns raw documents into the token files for one shuffled training epoch.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory, which contains
the `documents`, `labels` and `benchmark` tables. Every stage except the last preserves its input
columns. The first stage drops null and empty texts, and the second drops duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from shiftledger.llm.corpus import read_table, materialize
from shiftledger.llm.decontamination import drop_contaminated, find_leaks
from shiftledger.llm.mixing import mix_sources, compute_sampling_rates
from shiftledger.llm.near_duplicates import drop_near_duplicates
from shiftledger.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    build_labelled_corpus,
)
from shiftledger.llm.queries import EOS_TOKEN_ID, get_tokenizer_path
from shiftledger.llm.token_files import read_token_digests, write_token_files
from shiftledger.sources.scratch import new_scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or rejected by the quality model."""
    corpus = build_labelled_corpus(docs, read_table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, fit_quality_model(corpus))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix_and_shuffle(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. Repeated documents keep their ids."""
    return mix_sources(docs, compute_sampling_rates(docs, size=docs["n_chars"])).select(
        "document.*"
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write token files, preserving the shuffled order, and return a token digest for each row."""
    output = output or new_scratch_path(spark, "tokens")
    write_token_files(
        docs, output, get_tokenizer_path(), EOS_TOKEN_ID, sort_by_id=False
    )
    return read_token_digests(spark, output)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix_and_shuffle),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages, materializing each intermediate result as Parquet.

    Token files are written to `output`, which defaults to a new directory under `spark.checkpoint.dir`.
    """
    *prep_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in prep_stages:
        docs = materialize(stage(spark, docs, sf_dir)).rows
    return (
        final_stage(spark, docs, sf_dir, output)
        if output
        else final_stage(spark, docs, sf_dir)
    )
