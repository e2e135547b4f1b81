"""Sharding with hierarchical weighted rendezvous hashing, based on CRUSH (Weil et al., 2006).

A key is routed from region to rack to shard. At each level, every child gets an exponentially distributed score from
the key's hash, with a rate equal to its weight, and the child with the lowest score is selected. A child's score is
independent of its siblings, so changing weights only moves keys into or out of the subtrees whose weight changed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.llm.ranks import rank_within_groups


@dataclass(frozen=True)
class Shard:
    """A leaf of the topology tree. It receives keys in proportion to its ``weight``, and none if that is zero.

    Shards added together share a ``generation``. A region is scored separately for each of its generations, so the
    keys it gains by scaling out are assigned only to its new shards.
    """

    number: int
    region: str
    rack: str
    weight: float = 1.0
    generation: int = 0

    @property
    def path(self) -> tuple[str, str, str]:
        """The node names used for hashing at the region, rack and shard levels."""
        return f"{self.generation}:{self.region}", self.rack, str(self.number)


@dataclass(frozen=True)
class Topology:
    """The shard layout of a data store. The weight of a rack or region is the sum of its shards' weights."""

    shards: tuple[Shard, ...]

    def __post_init__(self) -> None:
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("shard numbers must differ")
        if any(shard.weight < 0 for shard in self.shards) or not any(
            shard.weight for shard in self.shards
        ):
            raise ValueError("weights must not be negative, and one must be positive")

    @classmethod
    def uniform(
        cls, regions: int, racks_per_region: int, shards_per_rack: int
    ) -> Topology:
        """Build a topology of equally weighted shards, numbered from 0 in rack order."""
        racks = [
            (f"region-{region}", f"rack-{rack}")
            for region in range(regions)
            for rack in range(racks_per_region)
        ]
        shard_numbers = range(len(racks) * shards_per_rack)
        return cls(
            tuple(
                Shard(number, *racks[number // shards_per_rack])
                for number in shard_numbers
            )
        )

    def grown(
        self, region: str, rack: str, weights: Sequence[float] = (1.0,)
    ) -> Topology:
        """Return a topology with shards added to one rack. They get their weighted share of keys; no others move."""
        next_number = max(shard.number for shard in self.shards) + 1
        generation = max(shard.generation for shard in self.shards) + 1
        new_shards = (
            Shard(next_number + i, region, rack, weight, generation)
            for i, weight in enumerate(weights)
        )
        return Topology((*self.shards, *new_shards))

    def locate(self, key: Column) -> Column:
        """Return the shard number for ``key``. Null is hashed like any other key."""
        return _select_shard(
            F.xxhash64(key),
            [shard for shard in self.shards if shard.weight > 0],
            level=0,
        )


def _select_shard(key: Column, shards: Sequence[Shard], level: int) -> Column:
    if len(shards) == 1:
        return F.lit(shards[0].number)
    children = defaultdict(list)
    for shard in shards:
        children["/".join(shard.path[: level + 1])].append(shard)
    scores = F.array(
        *(
            _rendezvous_score(key, name, sum(shard.weight for shard in subtree))
            for name, subtree in children.items()
        )
    )
    min_index = F.array_position(scores, F.array_min(scores)).cast("int")
    # elt evaluates only the selected branch.
    return F.elt(
        min_index,
        *(
            _select_shard(key, subtree, level + 1).cast("string")
            for subtree in children.values()
        ),
    ).cast("int")


def _rendezvous_score(key: Column, node: str, weight: float) -> Column:
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(node), key), 11) + 1) / 2.0**53
    return -F.log(uniform) / weight


def assign_shards(documents: DataFrame, topology: Topology) -> DataFrame:
    """Add each row's ``shard``, derived from ``doc_id``, and its consecutive, zero-based ``slot`` in that shard.

    Slots are ordered by a hash of the id, so reading a shard in slot order yields rows in pseudorandom order. Rows with
    the same id, including null, share a shard and get consecutive slots. The text is not inspected, and empty input
    gives empty output. Existing ``shard`` and ``slot`` columns are replaced, and all others are preserved.
    """
    doc_id = F.col("doc_id").cast("long")
    ranked_df = rank_within_groups(
        documents.drop("shard", "slot"),
        topology.locate(doc_id),
        [F.xxhash64(doc_id), doc_id],
    )
    return ranked_df.selectExpr("row.*", "group AS shard", "rank AS slot")


def write_shards(
    sharded_df: DataFrame, path: str, slots_per_file: int = 100_000
) -> None:
    """Write :func:`assign_shards` output to a new directory, partitioned by shard with each file sorted by slot."""
    file_index = F.floor(F.col("slot") / slots_per_file)
    sorted_df = sharded_df.repartition("shard", file_index).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.option("maxRecordsPerFile", slots_per_file).partitionBy(
        "shard"
    ).parquet(path)
