"""Reports on the combined contacts returned by ``directory.union_contacts``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.aggregates import exact_mean
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import look_up
from tallyhouse.operators.keyed import count_per_key
from tallyhouse.plans.contacts.directory import EMAIL, PHONE

MARK_KIND = "mark"


def report_reachability(marks: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return row counts, mean mark and reachability for each name with a mark or a contact.

    The inputs are unioned and aggregated in one shuffle instead of being joined.
    """
    labeled_marks = marks.select(
        F.lit(MARK_KIND).alias("kind"), F.col("student").alias("name"), "mark"
    )
    return (
        contacts.unionByName(labeled_marks, allowMissingColumns=True)
        .groupBy("name")
        .agg(
            F.count_if(F.col("kind") == EMAIL).alias("n_emails"),
            F.count_if(F.col("kind") == PHONE).alias("n_phones"),
            F.count_if(F.col("kind") == MARK_KIND).alias("n_mark_rows"),
            exact_mean(F.col("mark")).alias("mean_mark"),
            (F.count_if(F.col("contact") != "") > 0).alias("reachable"),
        )
    )


def find_linked_groups(contacts: DataFrame) -> DataFrame:
    """Return each name with the minimum name and the size of its connected component.

    Names that share a contact are each linked to the minimum name among them. This produces the
    same components as linking all pairs, with only one edge per row.
    """
    contacts = contacts.filter(F.col("name").isNotNull())
    name_contact_pairs = contacts.filter(F.col("contact") != "").select(
        "name", F.concat_ws(":", "kind", "contact").alias("contact")
    )
    shared_contacts = (
        name_contact_pairs.groupBy("contact")
        .agg(F.min("name").alias("first_name"), F.max("name").alias("last_name"))
        .filter(F.col("first_name") != F.col("last_name"))
    )
    components = connected_components(
        look_up(name_contact_pairs, shared_contacts, "contact").select(
            "name", "first_name"
        )
    )
    components_with_size = look_up(
        components, count_per_key(components, "component"), "component"
    )
    return (
        contacts.select("name")
        .distinct()
        .join(components_with_size.withColumnRenamed("node", "name"), "name", "left")
        .select(
            "name",
            F.coalesce("component", "name").alias("group_name"),
            F.coalesce("n", F.lit(1)).alias("group_size"),
        )
    )
