"""Customer segmentation using k-means on log-transformed, standardized RFM measures."""

from dataclasses import dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
    when,
)

from ledgerlens.operators.customers import MEASURES
from ledgerlens.sources.scratch import materialize

# Training converges once no centroid moves by more than this many standard deviations.
_TOLERANCE = 0.005


@dataclass(frozen=True)
class SegmentModel:
    """A fitted segmentation model: scaling parameters for each measure and one centroid per segment."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(cls, measures: DataFrame, num_segments: int, seed: int) -> "SegmentModel":
        """Fit the model, numbering segments by ascending mean spend. ``measures`` is scanned several times."""
        model = cls(*_compute_scaling_stats(measures), centres=[])
        # Deduplicate feature vectors into weighted points so the same point can't seed two initial centroids.
        points = materialize(
            measures.groupBy(array(*model._point()).alias("features")).count()
        )
        sample_points = sorted(
            row.features for row in points.limit(num_segments + 1).collect()
        )
        if len(sample_points) <= num_segments:
            return replace(model, centres=sample_points)._ordered_by_spend(measures)
        kmeans = KMeans(
            k=num_segments,
            weightCol="count",
            initSteps=5,
            maxIter=100,
            tol=_TOLERANCE,
            seed=seed,
        )
        kmeans_model = kmeans.fit(
            points.withColumn("features", array_to_vector("features"))
        )
        centroids = [centroid.tolist() for centroid in kmeans_model.clusterCenters()]
        return replace(model, centres=centroids)._ordered_by_spend(measures)

    def assign(self, measures: DataFrame) -> DataFrame:
        """Add a ``segment`` column with the index of each user's nearest centroid."""
        if not self.centres:
            return measures.withColumn("segment", lit(None).cast("int"))
        features = self._point()
        distances = array(
            *(
                sum((value - coord) ** 2 for value, coord in zip(features, centroid))
                for centroid in self.centres
            )
        )
        nearest_index = array_position(distances, array_min(distances)) - 1
        return measures.withColumn("segment", nearest_index.cast("int"))

    def _point(self) -> list[Column]:
        return [
            (_log_transform(name) - mean) / stddev if stddev else lit(0.0)
            for name, mean, stddev in zip(MEASURES, self.means, self.deviations)
        ]

    def _ordered_by_spend(self, measures: DataFrame) -> "SegmentModel":
        if not self.centres:
            return self
        mean_spend = (
            self.assign(measures)
            .groupBy("segment")
            .agg(avg("monetary").alias("mean"))
            .collect()
        )
        ranked = sorted(mean_spend, key=lambda row: (row.mean, row.segment))
        return replace(self, centres=[self.centres[row.segment] for row in ranked])


def _log_transform(measure: str) -> Column:
    return log1p(greatest(col(measure).cast("double"), lit(0.0)))


def _compute_scaling_stats(measures: DataFrame) -> tuple[list[float], list[float]]:
    """Return the mean and standard deviation of each log-transformed measure.

    A constant measure gets a standard deviation of exactly 0.
    """
    values = [_log_transform(name) for name in MEASURES]
    means = array(*(coalesce(avg(value), lit(0.0)) for value in values))
    stddevs = array(
        *(
            when(F.min(value) < F.max(value), stddev_pop(value)).otherwise(0.0)
            for value in values
        )
    )
    return tuple(measures.agg(means, stddevs).first())
