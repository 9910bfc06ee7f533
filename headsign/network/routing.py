"""Routing from the main hub to every stop: fewest rides, shortest run time and earliest arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    countDistinct,
    count_if,
    desc,
    lag,
    lit,
    size,
    struct,
)

from headsign.functions.times import MICROS_PER_SECOND
from headsign.model.rules import clean_calls
from headsign.model.feeds import TIMETABLE
from headsign.model.tables import POLL, ROUTE
from headsign.operators.graph import relax_until_converged, shortest_paths
from headsign.session import materialize
from headsign.sources.journeys import read_journeys, get_timed_hops
from headsign.sources.responses import get_latest_poll_pages, parse_poll_times

JOURNEY_KEY = ("response_id", "journey_no")


def compute_fewest_rides(calls: DataFrame) -> DataFrame:
    """Compute the fewest rides from the busiest stop to each served stop; null if unreachable.

    The search alternates between stops and routes, which avoids a self-join of each route's stops.
    """
    node_calls = clean_calls(calls).withColumnRenamed("stop_code", "node")
    stop_routes = materialize(node_calls.groupBy("node", *ROUTE).count())
    stops = stop_routes.groupBy("node").agg(F.sum("count").alias("count"))
    origin = _get_busiest_node(stops)

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        boardings = stop_routes.join(frontier, "node")
        route_rides = boardings.groupBy(*ROUTE).agg((F.min("rides") + 1).alias("rides"))
        return stop_routes.join(route_rides, list(ROUTE))

    rides = relax_until_converged(
        origin.withColumn("rides", lit(0)), ["rides"], expand_frontier
    )
    return _with_origin(stops.join(rides, "node", "left").drop("count"), origin)


def compute_shortest_run_times(responses: DataFrame) -> DataFrame:
    """Compute shortest run times from the best-connected stop, excluding wait and dwell time."""
    journeys = read_journeys(responses).withColumn("length", size("calls"))
    # Assign each link to the longest journey containing it, to get fewer, longer trails.
    longest_journey = F.max(
        struct(struct("length", *JOURNEY_KEY).alias("trail"), "hop_no")
    )
    links = materialize(
        get_timed_hops(journeys)
        .groupBy(col("from_stop").alias("source"), col("to_stop").alias("target"))
        .agg(
            F.min("run_micros").alias("weight"),
            longest_journey["trail"].alias("trail"),
            longest_journey["hop_no"].alias("step"),
        )
    )
    origin = _get_busiest_node(links.groupBy(col("source").alias("node")).count())
    paths = shortest_paths(links, origin).select(
        "node",
        (col("distance") / MICROS_PER_SECOND).alias("seconds"),
        col("links").alias("link_count"),
    )
    return _with_origin(paths, origin)


def compute_earliest_arrivals(responses: DataFrame) -> DataFrame:
    """Compute each stop's earliest arrival from the best-connected stop at the latest poll time.

    Each iteration follows every vehicle that can be boarded to the end of its ride, so there is
    one iteration per transfer.
    """
    ride_key = [*JOURNEY_KEY, "ride_no"]
    hops = materialize(
        _with_ride_numbers(get_timed_hops(_get_latest_journeys(responses)))
    )
    hops_by_stop = hops.groupBy(col("from_stop").alias("node"), col(POLL).alias("time"))
    origin = _get_busiest_node(
        hops_by_stop.agg(countDistinct("to_stop").alias("count"))
    )

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        boardings = (
            hops.join(frontier.withColumnRenamed("node", "from_stop"), "from_stop")
            .filter(col("departure_time") >= col("time"))
            .groupBy(*ride_key)
            .agg(F.min("hop_no").alias("boarded_at"))
        )
        reachable_hops = hops.join(boardings, ride_key).filter(
            col("hop_no") >= col("boarded_at")
        )
        return reachable_hops.select(
            col("to_stop").alias("node"), col("arrival_time").alias("time")
        )

    arrivals = relax_until_converged(origin, ["time"], expand_frontier)
    return _with_origin(arrivals.withColumnRenamed("time", "arrival_time"), origin)


def _get_latest_journeys(responses: DataFrame) -> DataFrame:
    """Return the journeys of the latest poll that has calls, fully parsing only its responses."""
    latest_pages = get_latest_poll_pages(parse_poll_times(responses, TIMETABLE))
    journeys = read_journeys(responses.join(latest_pages, "response_id", "left_semi"))
    return journeys.join(latest_pages, ["response_id", POLL], "left_semi")


def _with_ride_numbers(hops: DataFrame) -> DataFrame:
    """Add ``ride_no``, which increments when a hop doesn't connect to the previous one."""
    journey_window = Window.partitionBy(*JOURNEY_KEY).orderBy("hop_no")
    is_connected = (lag("to_stop").over(journey_window) == col("from_stop")) & (
        lag("arrival_time").over(journey_window) <= col("departure_time")
    )
    flagged = hops.withColumn("breaks", ~is_connected.eqNullSafe(True))
    return flagged.withColumn("ride_no", count_if("breaks").over(journey_window))


def _get_busiest_node(node_counts: DataFrame) -> DataFrame:
    """Return the row with the highest ``count``, breaking ties by the smallest ``node``."""
    return materialize(
        node_counts.orderBy(desc("count"), "node").limit(1).drop("count")
    )


def _with_origin(node_costs: DataFrame, origin: DataFrame) -> DataFrame:
    return node_costs.select(
        col("node").alias("stop_code"),
        origin.agg(F.min("node")).scalar().alias("origin"),
        *[name for name in node_costs.columns if name != "node"],
    )
