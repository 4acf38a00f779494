"""Helpers for building small DataFrames of synthetic embeddings."""

import math

from tests.llm.corpora import CONFLICTING_COLUMNS

SCHEMA = "vec_id bigint, embedding array<float>, label int"

# Column names that the vector operators use internally.
_EXTRA_CONFLICTING_COLUMNS = (
    "node",
    "digest",
    "cells",
    "core",
    "anchor",
    "tile",
    "slot",
    "width",
)


def create_embeddings_df(spark, rows):
    """Create a DataFrame from (id, vector, label) rows, adding columns with conflicting names."""
    extra_columns = (
        f"'extra' AS `{name}`"
        for name in (*CONFLICTING_COLUMNS, *_EXTRA_CONFLICTING_COLUMNS)
    )
    df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 3), SCHEMA)
    return df.selectExpr("*", *extra_columns)


def make_invalid_rows(first_id=9000):
    """Return rows whose vector is null or has a null, NaN or infinite component."""
    vectors = [None, [1.0, None], [1.0, math.nan], [math.inf, 1.0], [-math.inf]]
    return [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors * 2, first_id)]


def is_valid_vector(vector):
    """Return whether a vector is non-null and all its components are finite numbers."""
    return vector is not None and all(
        x is not None and math.isfinite(x) for x in vector
    )
