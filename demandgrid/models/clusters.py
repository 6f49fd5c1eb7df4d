"""K-means clusters of one-hot feature rows, used as a categorical feature.

Rows with the same token set are the same point, so k-means runs on the
distinct token sets weighted by their row counts: the weighted objective and
Lloyd updates equal those over all rows, while the number of points is
bounded by the grid and calendar instead of the data size. Centres are
learned on training rows only; every row then gets the index of its nearest
centre (ties to the lower index), and tokens unseen in training are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandgrid.functions import features as FT
from demandgrid.operators.encode import fit_vocabulary

CLUSTERS = 15
CLUSTER_SEED = 11
MAX_ITERATIONS = 300


@dataclass
class ClusterFit:
    encoder: CountVectorizerModel
    model: KMeansModel
    templates: tuple

    def assign(self, features: DataFrame, out: str = "cluster") -> DataFrame:
        """Add the nearest centre's index as text."""
        vec = self.encoder.transform(features.withColumn("_tokens", FT.tokens(self.templates)))
        return (
            self.model.transform(vec)
            .withColumn(out, F.col("_centre").cast("string"))
            .drop("_tokens", "_vec", "_centre")
        )


def fit_clusters(train: DataFrame, templates, k: int = CLUSTERS, seed: int = CLUSTER_SEED) -> ClusterFit:
    """K-means with ``k`` centres on the binary one-hot vectors of ``train``."""
    templates = tuple(templates)
    vocab = fit_vocabulary(train, templates)
    encoder = CountVectorizerModel.from_vocabulary(vocab.tokens, inputCol="_tokens", outputCol="_vec", binary=True)
    points = train.groupBy(FT.tokens(templates).alias("_tokens")).agg(F.count(F.lit(1)).cast("double").alias("_weight"))
    kmeans = KMeans(
        k=k,
        seed=seed,
        maxIter=MAX_ITERATIONS,
        tol=0.0,
        featuresCol="_vec",
        predictionCol="_centre",
        weightCol="_weight",
    )
    model = kmeans.fit(encoder.transform(points))
    return ClusterFit(encoder, model, templates)
