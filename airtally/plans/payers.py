"""Graph analyses of payments between phone numbers."""

from pyspark.sql import DataFrame, SparkSession

from airtally.functions.fields import in_stage, is_non_empty, is_success
from airtally.operators import graph
from airtally.operators.orders import order_records
from airtally.schema import Stage
from airtally.sources.archive import read_records
from airtally.workspace import materialize, scratch_folder


def payer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of the payment graph, such as households, resellers and rings."""
    components = graph.connected_components(
        build_payment_edges(read_records(spark, data_dir))
    )
    return components.selectExpr(
        "node AS phoneno", "component AS group_id", "component_size AS group_size"
    )


def unpaid_delivery_reach(
    spark: SparkSession, data_dir: str, reseller_links: int = 100
) -> DataFrame:
    """Find numbers connected by payments to a recipient of an unpaid top-up, with hop distances.

    Numbers with more than ``reseller_links`` neighbours are treated as resellers and excluded from
    the traversal, since sharing a reseller does not imply a relationship.
    """
    records = read_records(spark, data_dir)
    successes = records.filter(is_success())
    paid = order_records(successes, Stage.PAYMENT).select("order_id").distinct()
    delivered = order_records(successes, Stage.NOTIFICATION).filter(
        is_non_empty("phoneno")
    )
    edges = graph.symmetrize_edges(build_payment_edges(records)).distinct()
    with scratch_folder(spark) as scratch:
        non_hub_edges = graph.remove_hubs(
            materialize(edges, "links", scratch), reseller_links, scratch
        )
        unpaid = delivered.join(
            materialize(paid, "paid-orders", scratch), "order_id", "left_anti"
        )
        reachable = graph.nearest_sources(
            materialize(non_hub_edges, "private-links", scratch),
            unpaid.selectExpr("phoneno AS node"),
        )
    return reachable.selectExpr("node AS phoneno", "hops", "source AS nearest_suspect")


def payer_rank(
    spark: SparkSession, data_dir: str, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Use PageRank to score how much of the network each number funds, directly or indirectly."""
    ranked = graph.page_rank(
        build_payment_edges(read_records(spark, data_dir)), iterations, damping
    )
    return ranked.selectExpr("node AS phoneno", "in_degree AS recipients", "score")


def build_payment_edges(records: DataFrame) -> DataFrame:
    """Return a recipient-to-payer edge for each successful payment, excluding self-payments."""
    payments = records.filter(
        in_stage(Stage.PAYMENT)
        & is_success()
        & is_non_empty("phoneno")
        & is_non_empty("payphoneno")
    )
    return payments.selectExpr("phoneno AS src", "payphoneno AS dst").filter(
        "src <> dst"
    )
