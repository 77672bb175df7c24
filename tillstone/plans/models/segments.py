"""Customer segmentation: k-means on log-transformed recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    lit,
    log1p,
    rint,
    stddev_pop,
    struct,
    when,
)

from tillstone.sources.lake import Lake
from tillstone.sources.location import Journal
from tillstone.sources.scratch import materialize

MEASURES = ("recency_days", "total_orders", "total_sales")

# Width, in standard deviations, of the grid cells that customers are binned into for training.
GRID_STEP = 0.05
_GRID_PARTITIONS = 8


@dataclass(frozen=True)
class SegmentationModel:
    """The scaling parameters and cluster centres needed to assign customers to segments."""

    means: Sequence[float]
    deviations: Sequence[float]
    centres: Sequence[Sequence[float]] = ()

    @classmethod
    def fit(
        cls, customers: DataFrame, num_segments: int = 5, seed: int = 0
    ) -> SegmentationModel:
        """Fit the model on all customers. It has fewer than `num_segments` centres only if too few cells are occupied.

        The input is scanned once for the scaling parameters and once for the grid. K-means then iterates over the grid
        cells, whose number grows very slowly with the number of customers.
        """
        log_features = [log1p(measure) for measure in MEASURES]
        stddevs = [
            when(F.min(feature) < F.max(feature), stddev_pop(feature)).otherwise(0.0)
            for feature in log_features
        ]
        scaler = cls(
            *customers.agg(array(*map(avg, log_features)), array(*stddevs)).first()
        )
        if not any(scaler.deviations):
            return cls(scaler.means, scaler.deviations, [[0.0] * len(MEASURES)])
        k_means = KMeans(
            k=num_segments, seed=seed, maxIter=100, tol=GRID_STEP / 5, weightCol="count"
        )
        model = k_means.fit(scaler._grid(customers))
        # Sort the centres by spending so segment ids keep their meaning across training runs.
        centres = sorted(
            (centre.tolist() for centre in model.clusterCenters()),
            key=lambda centre: centre[::-1],
        )
        return cls(scaler.means, scaler.deviations, centres)

    @classmethod
    def load(cls, lake: Lake) -> SegmentationModel:
        return cls(**_get_model_journal(lake).latest())

    def save(self, lake: Lake) -> None:
        _get_model_journal(lake).add(asdict(self))

    def assign(self, customers: DataFrame) -> DataFrame:
        """Add a `segment` column with the index of the nearest cluster centre."""
        features = self._point()
        distances = [
            struct(
                sum((x - c) ** 2 for x, c in zip(features, centre)).alias("distance"),
                lit(index).alias("segment"),
            )
            for index, centre in enumerate(self.centres)
        ]
        return customers.withColumn("segment", array_min(array(*distances))["segment"])

    def _grid(self, customers: DataFrame) -> DataFrame:
        """Return `features` and `count` for each occupied grid cell.

        Row order is deterministic, so k-means initialization depends only on the seed.
        """
        cell = array(
            *(rint(coordinate / GRID_STEP) * GRID_STEP for coordinate in self._point())
        ).alias("cell")
        cells = (
            customers.groupBy(cell)
            .count()
            .repartition(_GRID_PARTITIONS, "cell")
            .sortWithinPartitions("cell")
        )
        return cells.select(array_to_vector("cell").alias("features"), "count")

    def _point(self) -> list[Column]:
        return [
            (log1p(measure) - mean) / stddev if stddev else lit(0.0)
            for measure, mean, stddev in zip(MEASURES, self.means, self.deviations)
        ]


def segment_customers(lake: Lake, rfm_df: DataFrame) -> DataFrame:
    """Fit a five-segment model on the RFM measures, save it to the lake, and return each customer's segment."""
    customers = materialize(rfm_df)
    model = SegmentationModel.fit(customers)
    model.save(lake)
    return model.assign(customers)


def _get_model_journal(lake: Lake) -> Journal:
    return Journal(lake.folder("models", "customer_segments"))
