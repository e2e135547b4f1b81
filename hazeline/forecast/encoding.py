"""Target and one-hot encoding of stations. Both use lookup tables, so they scale to any number of stations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.forecast.examples import FEATURES, in_temporal_train_set
from hazeline.operators.joins import lookup
from hazeline.operators.order_stats import with_row_index
from hazeline.scratch import materialize
from hazeline.sources.schemas import READING_KEY

# Smoothing weight: each station's mean is shrunk towards the global mean by this many pseudo-examples.
_PRIOR_EXAMPLES = 10


def compute_label_totals(train: DataFrame) -> DataFrame:
    """Materialize each station's example count (``examples``) and label sum (``total``)."""
    totals = train.groupBy("station_id").agg(
        F.expr("count(*) AS examples"), F.expr("sum(label) AS total")
    )
    return materialize(totals, "label-totals")


def compute_target_encoding(totals: DataFrame, global_mean: float) -> DataFrame:
    """Compute each station's smoothed mean label (``station_level``) from :func:`compute_label_totals` output.

    A regression tree's optimal split on a categorical feature is a threshold on the per-category mean label. This one
    column can therefore replace a column per station, keeping the feature vector size constant.
    """
    smoothed_mean = (
        f"(total + {_PRIOR_EXAMPLES} * {global_mean}D) / (examples + {_PRIOR_EXAMPLES})"
    )
    return totals.selectExpr(
        "station_id", f"round({smoothed_mean}, 6) AS station_level"
    )


def with_target_encoding(
    df: DataFrame, encodings: DataFrame, global_mean: float
) -> DataFrame:
    """Add ``station_level`` to a materialized DataFrame, defaulting to ``global_mean`` for unseen stations."""
    return lookup(df, encodings, ["station_id"], "left").fillna(
        {"station_level": global_mean}
    )


def index_stations(train: DataFrame) -> DataFrame:
    """Assign zero-based one-hot indices to stations, ordered by descending example count and then by id."""
    counts = train.groupBy("station_id").agg(F.expr("-count(*) AS fewer"))
    station_indices = with_row_index(counts, "struct(fewer, station_id)", "slot")
    return materialize(
        station_indices.selectExpr("station_id", "int(slot) AS station_slot"),
        "station-slots",
    )


def one_hot_encode_examples(examples: DataFrame) -> DataFrame:
    """Split materialized examples by time and one-hot encode stations using indices fitted on the training set.

    The encoding is sparse: ``station_slot`` is the index of the nonzero entry, or null for an unseen station.
    """
    split = examples.withColumn("is_train", in_temporal_train_set(examples))
    station_indices = index_stations(split.filter("is_train"))
    return lookup(split, station_indices, ["station_id"], "left").selectExpr(
        *READING_KEY,
        "is_train",
        "label",
        f"array({', '.join(f'double({name})' for name in FEATURES)}) AS features",
        "station_slot",
        f"int({len(FEATURES) + station_indices.count()}) AS vector_size",
    )
