"""Entity resolution: detect duplicate person records."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    length,
    lit,
    regexp_replace,
    translate,
    trim,
    when,
)

from shiftledger.operators.components import components_by_shared_value
from shiftledger.operators.skew import join_aggregate
from shiftledger.sources import Database, Source

MIN_PHONE_DIGITS = 7


def duplicate_person_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster persons transitively by shared email, phone or government id; return one row per person."""
    db = Database.open(spark, source)
    components = components_by_shared_value(
        _normalized_identifiers(db), "person_id", "identifier"
    )
    duplicate_counts = components.groupBy(col("component").alias("cluster_id")).count()
    persons = (
        db["person"]
        .join(components, "person_id", "left")
        .selectExpr("person_id", "coalesce(component, person_id) AS cluster_id")
    )
    return join_aggregate(persons, duplicate_counts, ["cluster_id"]).selectExpr(
        "person_id", "cluster_id", "coalesce(count, 0) + 1 AS cluster_size"
    )


def _normalized_identifiers(db: Database) -> DataFrame:
    """Return each stored person's normalized identifiers, excluding placeholders such as 0000."""
    normalized_email = translate(trim("email"), ascii_uppercase, ascii_lowercase)
    phone_digits = regexp_replace("phone", "[^0-9]", "")
    contacts = array(
        when(col("email").contains("@"), concat(lit("email:"), normalized_email)),
        when(
            length(phone_digits) >= MIN_PHONE_DIGITS,
            concat(lit("phone:"), phone_digits),
        ),
    )
    contact_identifiers = db["person"].select(
        "person_id", explode(contacts).alias("identifier")
    )
    government_identifiers = (
        db["employee"]
        .join(db["person"], "person_id", "left_semi")
        .selectExpr("person_id", "concat('id:', hex(government_id_hash)) AS identifier")
    )
    return contact_identifiers.unionByName(government_identifiers).dropna()
