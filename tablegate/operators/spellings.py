"""Standardize spelling variants of a name to one canonical spelling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from tablegate.functions.text import folded
from tablegate.operators.components import connected_components, with_component
from tablegate.operators.similarity import SimilarityMeasure, find_similar_pairs
from tablegate.operators.skew import skew_join
from tablegate.sources.workspace import materialize


def standardize_spellings(
    rows: DataFrame,
    column: str,
    id_column: str,
    measure: SimilarityMeasure,
    block: Sequence[str] = (),
) -> DataFrame:
    """Return each distinct spelling per block, with n_rows, ``standard`` and n_spellings.

    Spellings are clustered into connected components of similar pairs, ignoring case and accents.
    ``standard`` is the cluster's most frequent spelling, with ties broken by sort order.
    """
    spellings = materialize(
        rows.groupBy(*block, column)
        .agg(count("*").alias("n_rows"), F.min(id_column).alias("first_id"))
        .withColumn("text", folded(column))
    )
    normalized = materialize(
        spellings.groupBy(*block, "text").agg(
            F.min("first_id").alias("id"),
            count("*").alias("n_of_form"),
            F.min(struct(-col("n_rows"), column)).alias("best"),
        )
    )
    labels = connected_components(find_similar_pairs(normalized, measure, block))
    labelled = with_component(normalized, "id", labels)
    clusters = labelled.groupBy("component").agg(
        F.min("best")[column].alias("standard"), F.sum("n_of_form").alias("n_spellings")
    )
    mapping = materialize(
        skew_join(labelled.drop("best"), clusters, ["component"], "n_spellings")
    )
    return skew_join(spellings, mapping, [*block, "text"], "n_of_form").select(
        *block, column, "n_rows", "standard", "n_spellings"
    )
