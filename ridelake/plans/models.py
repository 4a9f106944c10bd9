"""Models: trip duration from pickup-time features, and pickup hotspots.

Both use Spark ML, so training and scoring run as distributed jobs over DataFrames.

Duration model: a random forest regressor on ``ln(1 + duration)``, which makes squared error
the RMSLE the model is measured by. A forest grows all its trees level by level in the same
passes over the data, so it needs far fewer Spark jobs than boosting, whose trees are built one
after another. Features are what is known at pickup: vendor, hour, weekday, month, passengers,
the four coordinates, the stored flag, and the great-circle and per-axis distances they imply.
NULL or odd values are filled and flagged, so every trip gets a prediction. Held-out trips are
chosen by a hash of their ID (about 20%), repeatably. The baseline predicts the training median
duration of the pickup hour.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions import haversine_km, iso_weekday, seeded_hash
from ridelake.plans.cleaning import rides_with_clean_keys
from ridelake.session import new_run_dir
from ridelake.sources import feeds

FEATURES = [
    "vendor",
    "hour",
    "weekday",
    "month",
    "passengers",
    "plat",
    "plon",
    "dlat",
    "dlon",
    "stored",
    "dist_km",
    "dlat_km",
    "dlon_km",
    "coords_ok",
]
HOLDOUT_PERCENT = 20
#: Models are trained on one partition for so many rows, and on no fewer than ``MIN_TRAINING_PARTS``.
TRAINING_ROWS_PER_PART = 250_000
MIN_TRAINING_PARTS = 8
MAX_DURATION = 86_399


def _num(c: str, default: float) -> Column:
    return F.coalesce(F.col(c).cast("double"), F.lit(default))


def duration_features(trips: DataFrame) -> DataFrame:
    """Pickup-time features, never NULL: missing values are filled and flagged."""
    ok = (
        F.col("pickup_latitude").between(-90, 90)
        & F.col("dropoff_latitude").between(-90, 90)
        & F.col("pickup_longitude").between(-180, 180)
        & F.col("dropoff_longitude").between(-180, 180)
        & ~((F.col("pickup_latitude") == 0) & (F.col("pickup_longitude") == 0))
        & ~((F.col("dropoff_latitude") == 0) & (F.col("dropoff_longitude") == 0))
    )
    dist = haversine_km("pickup_latitude", "pickup_longitude", "dropoff_latitude",
                        "dropoff_longitude")
    km_per_deg = 111.2
    return trips.select(
        "*",
        _num("vendor_id", 0).alias("vendor"),
        F.coalesce(F.hour("pickup_datetime"), F.lit(0)).cast("double").alias("hour"),
        F.coalesce(iso_weekday("pickup_datetime"), F.lit(0)).cast("double").alias("weekday"),
        F.coalesce(F.month("pickup_datetime"), F.lit(0)).cast("double").alias("month"),
        _num("passenger_count", -1).alias("passengers"),
        _num("pickup_latitude", 0).alias("plat"),
        _num("pickup_longitude", 0).alias("plon"),
        _num("dropoff_latitude", 0).alias("dlat"),
        _num("dropoff_longitude", 0).alias("dlon"),
        F.when(F.upper(F.trim("store_and_fwd_flag")) == "Y", 1.0).otherwise(0.0).alias("stored"),
        F.when(ok, dist).otherwise(F.lit(-1.0)).alias("dist_km"),
        F.when(ok, F.abs(F.col("dropoff_latitude") - F.col("pickup_latitude")) * km_per_deg)
        .otherwise(F.lit(-1.0))
        .alias("dlat_km"),
        F.when(
            ok,
            F.abs(F.col("dropoff_longitude") - F.col("pickup_longitude"))
            * km_per_deg
            * F.cos(F.radians("pickup_latitude")),
        )
        .otherwise(F.lit(-1.0))
        .alias("dlon_km"),
        F.when(ok, 1.0).otherwise(0.0).alias("coords_ok"),
    )


def training_rows(trips: DataFrame) -> DataFrame:
    """Trips with a plausible duration, one per ID (repeated IDs are copies)."""
    return trips.where(F.col("trip_duration").between(1, MAX_DURATION)).dropDuplicates(["id"])


def is_holdout(id_col: str = "id") -> Column:
    return seeded_hash(0, "holdout", id_col) % 100 < HOLDOUT_PERCENT


def spread_for_iterations(df: DataFrame) -> DataFrame:
    """Deal rows into partitions by their content, in order inside each.

    Forests sample and k-means starts by partition. The number of partitions follows from the number of
    rows alone, so the model is the same on any number of cores.
    """
    parts = max(MIN_TRAINING_PARTS, math.ceil(df.count() / TRAINING_ROWS_PER_PART))
    return df.repartition(parts, *df.columns).sortWithinPartitions(*df.columns)


def fit_duration_model(train: DataFrame, seed: int = 42) -> PipelineModel:
    """Fit the feature pipeline and a random forest on ln(1 + duration)."""
    data = spread_for_iterations(
        duration_features(train)
        .withColumn("label", F.log1p(F.col("trip_duration").cast("double")))
        .select(*FEATURES, "label")
    ).cache()
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            RandomForestRegressor(
                featuresCol="features",
                labelCol="label",
                numTrees=24,
                maxDepth=8,
                minInstancesPerNode=5,
                subsamplingRate=0.8,
                featureSubsetStrategy="onethird",
                maxMemoryInMB=1024,
                seed=seed,
            ),
        ]
    )
    try:
        return pipeline.fit(data)
    finally:
        data.unpersist()


def predict_durations(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """Add ``predicted_duration``: whole seconds, at least 1."""
    scored = model.transform(duration_features(trips))
    seconds = F.round(F.expm1(F.col("prediction")))
    return scored.withColumn(
        "predicted_duration",
        F.greatest(F.lit(1), F.coalesce(seconds, F.lit(1.0)).cast("int")),
    )


def rmsle(pred: str, actual: str) -> Column:
    return F.sqrt(
        F.avg(F.pow(F.log1p(F.col(pred).cast("double")) - F.log1p(F.col(actual).cast("double")), 2))
    )


def hourly_median_baseline(train: DataFrame, test: DataFrame) -> DataFrame:
    """Predict each test trip's duration as the training median of its pickup hour."""
    medians = train.groupBy(F.hour("pickup_datetime").alias("_h")).agg(
        F.percentile("trip_duration", 0.5).alias("_median")
    )
    overall = train.agg(F.percentile("trip_duration", 0.5).alias("_overall"))
    # 24 hours and one overall row: bounded tables, broadcast.
    return (
        test.withColumn("_h", F.hour("pickup_datetime"))
        .join(F.broadcast(medians), "_h", "left")
        .crossJoin(F.broadcast(overall))
        .withColumn("baseline", F.coalesce("_median", "_overall"))
    )


def evaluate_duration_model(trips: DataFrame, model_path: str, seed: int = 42) -> DataFrame:
    """Train on ~80% of trip IDs, save the model, and report held-out RMSLE vs the baseline."""
    rows_path = f"{model_path}-rows"
    training_rows(trips).withColumn("_test", is_holdout()).write.mode("overwrite").parquet(rows_path)
    rows = trips.sparkSession.read.parquet(rows_path)
    train, test = rows.where(~F.col("_test")), rows.where(F.col("_test"))
    model = fit_duration_model(train, seed)
    model.write().overwrite().save(model_path)
    scored = predict_durations(model, test)
    base = hourly_median_baseline(train, test)
    model_err = scored.agg(rmsle("predicted_duration", "trip_duration").alias("rmsle"))
    base_err = base.agg(rmsle("baseline", "trip_duration").alias("baseline_rmsle"))
    counts = rows.agg(
        F.count_if(~F.col("_test")).cast("bigint").alias("train_rows"),
        F.count_if(F.col("_test")).cast("bigint").alias("test_rows"),
    )
    return counts.crossJoin(model_err).crossJoin(base_err)


def trip_duration_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train the duration model and report held-out RMSLE against the hourly baseline."""
    model_path = f"{new_run_dir(spark, 'duration-model')}/model"
    report = evaluate_duration_model(feeds.trip_train(spark, base_dir), model_path)
    return spark.createDataFrame([report.first()], report.schema)


def score_trips(model: PipelineModel, trips: DataFrame) -> DataFrame:
    return predict_durations(model, trips).select("id", "predicted_duration")


def trip_duration_scoring_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train on trip_train, save the model, score trip_test and write the predictions."""
    run = new_run_dir(spark, "duration-scoring")
    model = fit_duration_model(training_rows(feeds.trip_train(spark, base_dir)))
    model.write().overwrite().save(f"{run}/model")
    loaded = PipelineModel.load(f"{run}/model")
    score_trips(loaded, feeds.trip_test(spark, base_dir)).write.mode("overwrite").parquet(
        f"{run}/predictions"
    )
    return spark.read.parquet(f"{run}/predictions")


# --- hotspots ------------------------------------------------------------------------------


def pickup_points(rides: DataFrame) -> DataFrame:
    """All pickup points with coordinates on the globe and not exactly (0, 0)."""
    return rides.where(
        F.col("pickup_latitude").between(-90, 90)
        & F.col("pickup_longitude").between(-180, 180)
        & ~((F.col("pickup_latitude") == 0) & (F.col("pickup_longitude") == 0))
    ).select("pickup_latitude", "pickup_longitude")


def service_area(points: DataFrame, tail: float = 0.001) -> DataFrame:
    """The points between the ``tail`` and ``1 - tail`` quantiles of latitude and longitude, in
    whole hundredths of a degree, so that counting them takes bounded memory.

    Cluster centres are placed on these, or stray far-away points would each claim one.
    """
    lat, lon = (F.floor(F.col(c) * 100) for c in ("pickup_latitude", "pickup_longitude"))
    tails = F.array(F.lit(tail), F.lit(1 - tail))
    row = points.agg(F.percentile(lat, tails), F.percentile(lon, tails)).first()
    if row[0] is None:
        return points
    return points.where(lat.between(*row[0]) & lon.between(*row[1]))


def pickup_hotspots(rides: DataFrame, k: int = 8, seed: int = 42) -> DataFrame:
    """k-means hotspots: each cluster's centre, and the rides nearest to it. Every valid pickup is
    counted."""
    assembler = VectorAssembler(
        inputCols=["pickup_latitude", "pickup_longitude"], outputCol="features"
    )
    valid = pickup_points(rides)
    points = assembler.transform(spread_for_iterations(service_area(valid))).cache()
    try:
        model = KMeans(k=k, seed=seed, maxIter=40).fit(points)
        every = assembler.transform(valid)
        counts = model.transform(every).groupBy(F.col("prediction").alias("cluster_id")).agg(
            F.count(F.lit(1)).cast("bigint").alias("ride_count")
        )
        centers = model.clusterCenters()
        spark = rides.sparkSession
        centre_rows = spark.createDataFrame(
            [(i, float(c[0]), float(c[1])) for i, c in enumerate(centers)],
            "cluster_id int, center_lat double, center_lon double",
        )
        out = centre_rows.join(counts, "cluster_id", "left").select(
            "cluster_id",
            "center_lat",
            "center_lon",
            F.coalesce("ride_count", F.lit(0)).cast("bigint").alias("ride_count"),
        )
        return spark.createDataFrame(out.collect(), out.schema)
    finally:
        points.unpersist()


def pickup_hotspot_kmeans_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """k-means pickup hotspots: centre and ride count per cluster."""
    return pickup_hotspots(rides_with_clean_keys(spark, base_dir))
