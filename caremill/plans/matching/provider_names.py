"""Fuzzy matching of free-text provider names: directory lookup and similarity clustering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    lit,
    lower,
    min_by,
    struct,
)

from caremill.functions.text import name_similarity, normalize_name
from caremill.operators.components import with_component
from caremill.operators.edit_join import connecting_pairs, near_pairs
from caremill.operators.joins import lookup_join
from caremill.operators.ranking import first_per_key
from caremill.scratch import materialize

# One edit per five characters corresponds to a similarity score of 0.8.
SUGGESTION_CHARS_PER_EDIT = 5
CLUSTER_CHARS_PER_EDIT = 10


def _to_single_block(df: DataFrame, text_col: str) -> DataFrame:
    return df.select(lit(0).alias("block"), col(text_col).alias("text"))


def suggest_providers(encounters: DataFrame, providers: DataFrame) -> DataFrame:
    """Suggest the closest directory name for each encounter without a known provider NPI.

    The suggestion is null if no name is within the edit distance threshold.
    """
    known_npis = providers.select(col("provider_npi").alias("encounter_npi")).distinct()
    unmatched = lookup_join(
        encounters, known_npis, ["encounter_npi"], "left_anti"
    ).select("encounter_id", lower("provider_name").alias("probe"))
    directory = providers.select(
        lower("provider_name").alias("entry"),
        col("provider_npi").alias("suggested_npi"),
        col("provider_name").alias("directory_name"),
    )
    tiebreakers = [asc_nulls_last("suggested_npi"), "directory_name"]
    directory = first_per_key(directory, ["entry"], tiebreakers)
    candidate_pairs = near_pairs(
        materialize(_to_single_block(unmatched, "probe").distinct()),
        _to_single_block(directory, "entry"),
        SUGGESTION_CHARS_PER_EDIT,
    )
    scored = lookup_join(candidate_pairs, directory, ["entry"], "inner").withColumn(
        "name_fuzzy_score", name_similarity("entry", "probe")
    )
    best_matches = first_per_key(
        scored, ["probe"], [desc("name_fuzzy_score"), *tiebreakers]
    )
    return lookup_join(unmatched, best_matches, ["probe"]).select(
        "encounter_id", "suggested_npi", "directory_name", "name_fuzzy_score"
    )


def cluster_spellings(claims: DataFrame) -> DataFrame:
    """Map each provider name spelling on claims to the most frequent spelling in its cluster.

    Two spellings share an edge if their edit distance is at most 10% of the longer one's length.
    Clusters are the connected components of that graph.
    """
    spellings = materialize(
        claims.groupBy("rendering_provider_name")
        .count()
        .groupBy(normalize_name("rendering_provider_name").alias("spelling"))
        .agg(F.sum("count").alias("claim_rows"))
        .dropna()
    )
    edges = connecting_pairs(spellings.toDF("text", "weight"), CLUSTER_CHARS_PER_EDIT)
    clustered = materialize(with_component(spellings, "spelling", edges))
    most_frequent = min_by("spelling", struct(-col("claim_rows"), "spelling"))
    clusters = clustered.groupBy("component").agg(
        most_frequent.alias("canonical_name"), count("*").alias("cluster_size")
    )
    return lookup_join(clustered, clusters, ["component"]).drop("component")
