"""Entity resolution: find the patient documents that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    explode,
    forall,
    isnotnull,
)

from caremill.functions.text import normalize_name
from caremill.operators.components import with_component
from caremill.operators.joins import many_to_many_join, lookup_join
from caremill.scratch import materialize


def resolve_identity_groups(patients: DataFrame) -> DataFrame:
    """Group documents that are transitively linked by member id, or by name and date of birth.

    Each document is linked only to the first document with the same identifier, which yields the
    same connected components as linking all pairs.
    """
    person_key = [
        normalize_name(name) for name in ("first_name", "last_name", "date_of_birth")
    ]
    identifiers = array(array("member_id"), array(*person_key))
    complete_ids = F.filter(identifiers, lambda parts: forall(parts, isnotnull))
    doc_ids = patients.select("doc_path", explode(complete_ids).alias("identifier"))
    shared_ids = (
        doc_ids.groupBy("identifier")
        .agg(F.min("doc_path").alias("a"), count("*").alias("documents"))
        .where("documents > 1")
    )
    edges = lookup_join(doc_ids, shared_ids, ["identifier"], "inner").selectExpr(
        "a", "doc_path AS b"
    )
    documents = patients.select("doc_path", "member_id")
    components = materialize(with_component(documents, "doc_path", edges))
    group_stats = components.groupBy("component").agg(
        F.min("doc_path").alias("group_path"),
        count("*").alias("group_size"),
        count_distinct("member_id").alias("member_ids"),
    )
    return lookup_join(components, group_stats, ["component"]).drop(
        "component", "member_id"
    )


def pair_same_member_documents(patients: DataFrame) -> DataFrame:
    """Self-join documents on member id, including each document's pair with itself.

    The output is quadratic in the documents per member; ``resolve_identity_groups`` is linear.
    """
    documents = patients.select("member_id", "doc_path", "last_name")
    other_documents = documents.toDF("member_id", "other_doc_path", "other_last_name")
    return many_to_many_join(documents, other_documents, ["member_id"], "left").select(
        "doc_path", "other_doc_path", "member_id", "last_name", "other_last_name"
    )
