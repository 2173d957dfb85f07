"""Graph analytics jobs on the flight network built from offered legs and routes."""

from pyspark.sql import DataFrame, SparkSession

from farecraft.operators import estimates, network
from farecraft.schemas import ITINERARIES
from farecraft.sources.catalog import Source, read_table


def compute_fewest_legs(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the minimum number of flight legs between each pair of connected airports."""
    return network.compute_fewest_legs(read_table(spark, source, ITINERARIES))


def cheapest_ticket_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Find the lowest total fare between airports when separate tickets may be chained."""
    return network.find_cheapest_ticket_chains(read_table(spark, source, ITINERARIES))


def airport_pagerank(spark: SparkSession, source: Source) -> DataFrame:
    """Compute PageRank hub scores for airports over the full leg graph, including stopovers."""
    return network.compute_hub_scores(read_table(spark, source, ITINERARIES))


def airline_network_components(spark: SparkSession, source: Source) -> DataFrame:
    """Find the connected components of each airline's airport network."""
    return network.find_airline_components(read_table(spark, source, ITINERARIES))


def approx_busiest_links(spark: SparkSession, source: Source) -> DataFrame:
    """Find the airport-to-airport links with the most offered legs."""
    return estimates.find_frequent_links(read_table(spark, source, ITINERARIES))
