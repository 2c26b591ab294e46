"""Graph analysis of travel data: traveller identity resolution and airport connectivity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from varve.operators.graph import connected_components, shortest_path_lengths
from varve.operators.relational import distinct_keys
from varve.operators.skew import find_hot_keys, with_key_aggregates
from varve.plans.datasets import TRAVEL_RAW
from varve.plans.travel.dimensions import PERSON_KEY

TRIP_MATCH_KEY = ["person_name", "flight_id", "travel_date"]


def find_identity_groups(raw: DataFrame) -> DataFrame:
    """Return each person ID with the minimum ID and size of its connected component.

    IDs that share a trip are linked to the trip's minimum ID. This yields the same components as
    linking all pairs, with only one edge per ID.
    """
    bookings = raw.select(*PERSON_KEY, *TRIP_MATCH_KEY).dropna()
    edges = with_key_aggregates(
        bookings, TRIP_MATCH_KEY, {"smallest": F.min("person_id")}
    )
    components = connected_components(edges.select(*PERSON_KEY, "smallest")).toDF(
        *PERSON_KEY, "master_id"
    )
    people = (
        distinct_keys(raw, PERSON_KEY).dropna().join(components, PERSON_KEY, "left")
    )
    resolved_ids = people.withColumn("master_id", coalesce("master_id", "person_id"))
    hot_keys = find_hot_keys(components, ["master_id"])
    return with_key_aggregates(
        resolved_ids, ["master_id"], {"group_size": count("*")}, hot_keys
    )


def travel_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve IDs that share trips under the same name to one master ID per traveller."""
    return find_identity_groups(TRAVEL_RAW.read(spark, data_dir))


def travel_route_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of flights between each pair of airports connected by loaded trips."""
    return shortest_path_lengths(TRAVEL_RAW.read(spark, data_dir))
