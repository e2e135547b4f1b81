"""Multi-source graph searches over the station network, with no limit on path length."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.graph.network import Network
from hazeline.operators.joins import SaltedRows
from hazeline.scratch import scratch_folder
from hazeline.sizes import fits_broadcast


def find_nearest_sources(network: Network, sources: DataFrame) -> DataFrame:
    """Return each station's nearest ``source_id`` and the shortest ``distance_m`` from it along directed edges.

    Ties are broken by lowest id. Both columns are null for unreachable stations.
    """
    links = network.links.drop("edges").filter("length IS NOT NULL")
    seeds = sources.selectExpr(
        "station_id", "struct(0D AS distance_m, station_id AS source_id) AS offer"
    )
    shortest = F.expr(
        "min(struct(offer.distance_m + length AS distance_m, offer.source_id AS source_id))"
    )
    return _search(network, links, seeds, shortest)


def fill_from_neighbours(network: Network, known_values: DataFrame) -> DataFrame:
    """Propagate ``value`` from the stations in ``known_values``, and count the ``hops`` from the nearest one.

    Each station is imputed with the mean of its neighbours one hop closer. Both columns are null if it is unreachable.
    """
    seeds = known_values.selectExpr(
        "station_id", "struct(0 AS hops, double(value) AS value) AS offer"
    )
    mean = F.expr("struct(min(offer.hops) + 1 AS hops, avg(offer.value) AS value)")
    return _search(network, network.neighbours, seeds, mean)


def _search(
    network: Network, links: DataFrame, seeds: DataFrame, message_agg: Column
) -> DataFrame:
    """Propagate candidates until convergence and return the fields of each station's minimum ``offer``.

    The frontier holds the stations whose latest candidate improves on all previous ones. Their candidates are sent
    along ``links``, and ``message_agg`` reduces each station's incoming messages to one new candidate. Each hop writes
    only its own candidates. While those fit in a broadcast, the links and previous candidates are scanned but never
    shuffled.
    """
    spark = seeds.sparkSession
    salted = SaltedRows(links, ["sender"])
    folder = scratch_folder(spark, "offers").path
    read = spark.read.schema(seeds.schema).option("recursiveFileLookup", True).parquet
    candidates = seeds
    for hop in count():
        previous = read(folder).selectExpr("station_id AS holder", "offer AS held")
        candidates.write.parquet(f"{folder}/{hop}")
        latest = read(f"{folder}/{hop}").withColumnRenamed("station_id", "sender")
        if latest.isEmpty():
            break
        can_broadcast = fits_broadcast(latest)
        strategy = "broadcast" if can_broadcast else "merge"
        unimproved = previous.join(
            latest.hint(strategy),
            F.expr("holder = sender AND held <= offer"),
            "left_semi",
        )
        frontier = latest.join(
            unimproved.selectExpr("holder AS sender").distinct().hint(strategy),
            "sender",
            "left_anti",
        )
        messages = (
            links.join(F.broadcast(frontier), "sender")
            if can_broadcast
            else salted.join(frontier)
        )
        candidates = messages.groupBy(F.col("receiver").alias("station_id")).agg(
            message_agg.alias("offer")
        )
    best = read(folder).groupBy("station_id").agg(F.min("offer").alias("offer"))
    return network.stations.join(
        best.select("station_id", "offer.*"), "station_id", "left"
    )
