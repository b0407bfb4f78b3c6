"""K-means clustering of car specifications with Spark MLlib.

Features are assembled into a vector and clustered by MLlib's distributed
Lloyd iterations; each iteration aggregates per-cluster sums across the
cluster, so only k centres ever reach the driver.  Row ids are kept out of
the features, where they would distort every distance.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

CAR_FEATURES = ["mpg", "cylinders", "displacement", "weight", "acceleration", "model_year"]
CAR_NUMERIC = ["mpg", "cylinders", "displacement", "weight", "acceleration", "model_year",
               "origin"]


def feature_rows(df: DataFrame, features: list[str]) -> DataFrame:
    """Features as doubles; rows with a null or NaN feature are dropped."""
    cols = [F.col(c).cast("double").alias(c) for c in features]
    return df.select(*cols).na.drop(how="any")


def assemble(df: DataFrame, features: list[str], output: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol=output).transform(df)


def _squared_distances(features: list[str], centers: list[list[float]]) -> Column:
    """The squared distance of a row to each centre, as an array."""
    return F.array(*(sum(((F.col(f) - F.lit(v)) ** 2 for f, v in zip(features, c)), F.lit(0.0)) for c in centers))


def fit_kmeans(rows: DataFrame, features: list[str], k: int = 4, seed: int = 1, tolerance: float = 1e-6,
               max_passes: int = 1000) -> list[list[float]]:
    """k centres, each the mean of the rows nearest to it.

    MLlib finds the centres; further passes then assign and average until no
    coordinate moves by more than ``tolerance`` of its size.  A centre without
    rows moves to the row that is farthest from its own centre.  Centres that
    still move after ``max_passes`` raise an error.  Fewer distinct rows than
    k give as many centres as there are distinct rows; none give no centres.
    """
    rows = rows.select(*features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        k = min(k, rows.distinct().limit(k).count())
        if not k:
            return []
        if k == 1:
            return [list(map(float, rows.agg(*(F.avg(f) for f in features)).first()))]
        model = KMeans(k=k, seed=seed, maxIter=100, tol=1e-4).fit(assemble(rows, features))
        centers = [[float(v) for v in c] for c in model.clusterCenters()]
        centers += [list(centers[0]) for _ in range(k - len(centers))]
        for _ in range(max_passes):
            before, centers = centers, _next_centers(rows, features, centers)
            if all(abs(x - y) <= tolerance * max(abs(x), abs(y), 1e-9)
                   for old, new in zip(before, centers) for x, y in zip(old, new)):
                return centers
        raise RuntimeError(f"centres still move after {max_passes} passes")
    finally:
        rows.unpersist()


def _next_centers(rows: DataFrame, features: list[str], centers: list[list[float]]) -> list[list[float]]:
    """The mean of the rows nearest to each centre; only k rows reach the driver."""
    near = rows.withColumn("_d", _squared_distances(features, centers)).withColumn("_near", F.array_min("_d"))
    found = {r.cluster: r for r in near.groupBy((F.array_position("_d", F.col("_near")) - 1).alias("cluster")).agg(
        *(F.avg(f).alias(f) for f in features), F.max(F.struct("_near", *features)).alias("farthest")).collect()}
    spare = iter(sorted((r.farthest for r in found.values()), reverse=True))
    new = []
    for i, center in enumerate(centers):
        row = found.get(i) or next(spare, None)
        new.append([float(row[f]) for f in features] if row else center)
    return new


def centers_frame(spark: SparkSession, centers: list[list[float]], features: list[str]) -> DataFrame:
    """One row per centre and feature (k x features values)."""
    rows = [(i, f, v) for i, c in enumerate(centers) for f, v in zip(features, c)]
    return spark.createDataFrame(rows, "cluster INT, feature STRING, value DOUBLE")


def assign(centers: list[list[float]], rows: DataFrame, features: list[str]) -> DataFrame:
    """Each row with the index of its nearest centre (ties to the lower index)."""
    if not centers:
        return rows.select(*features, F.lit(None).cast("int").alias("prediction"))
    distances = _squared_distances(features, centers)
    return rows.select(*features, (F.array_position(distances, F.array_min(distances)) - 1)
                       .cast("int").alias("prediction"))


def index_labels(df: DataFrame, column: str, output: str = "label") -> DataFrame:
    """Index a column's values, most frequent first (MLlib ``StringIndexer``).

    The fitted indexer holds every distinct value on the driver, so use it
    only on columns with a bounded number of values -- never on row ids.
    """
    from pyspark.ml.feature import StringIndexer
    return StringIndexer(inputCol=column, outputCol=output).fit(df).transform(df)


def with_row_id(df: DataFrame, name: str = "row_id") -> DataFrame:
    """A unique, increasing (not consecutive) id per row, computed per
    partition without a shuffle."""
    return df.withColumn(name, F.monotonically_increasing_id())
