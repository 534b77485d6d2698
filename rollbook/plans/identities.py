"""Entity resolution for people who are registered under more than one student id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.parsing import iso_date
from rollbook.functions.text import title_case
from rollbook.operators.components import connected_components
from rollbook.operators.joins import join_dimension
from rollbook.operators.rows import with_required_columns
from rollbook.plans.registers import filter_valid_student_ids


def find_duplicate_students(raw_students: DataFrame) -> DataFrame:
    """Cluster the student ids that are linked, directly or transitively, by a shared name and birth date.

    Each id gets an edge only to the minimum id with the same name and birth date. That yields the same
    components as linking all pairs, but a placeholder name on a million rows creates only a million edges.
    """
    match_columns = {
        "first": title_case("firstname"),
        "last": title_case("lastname"),
        "born": iso_date("dateofbirth"),
    }
    matchable = with_required_columns(
        filter_valid_student_ids(raw_students), **match_columns
    ).filter((F.col("first") != "") & (F.col("last") != ""))
    candidates = matchable.select("student_id", *match_columns)
    match_groups = candidates.groupBy(*match_columns).agg(
        F.min("student_id").alias("least_id"), F.max("student_id").alias("last_id")
    )
    edges = join_dimension(
        candidates,
        match_groups.filter(F.col("least_id") < F.col("last_id")),
        list(match_columns),
    )
    cluster_members = connected_components(edges, "student_id", "least_id").toDF(
        "student_id", "cluster_id"
    )
    cluster_sizes = cluster_members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size")
    )
    return join_dimension(cluster_members, cluster_sizes, ["cluster_id"]).select(
        "student_id", "cluster_id", "cluster_size"
    )
