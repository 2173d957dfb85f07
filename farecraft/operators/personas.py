"""Traveller persona classification and behavioural segmentation."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    count,
    count_if,
    isnull,
    lit,
    log,
    log1p,
    sqrt,
    stddev_pop,
    struct,
    weekday,
    when,
)

from farecraft.functions.values import is_valid_fare, valid_fare_or_null
from farecraft.operators.users import PERSONAS
from farecraft.session import checkpoint_reliably

# Users whose id is a multiple of this value are held out as the classifier's test set.
HOLDOUT_MODULUS = 5

_PLAUSIBLE_AGES = (1, 110)
_MAX_KMEANS_ATTEMPTS = 5
_TARGET_UNEXPLAINED_VARIANCE_RATIO = 2 / 3


def _build_persona_features(users: DataFrame, records: DataFrame) -> DataFrame:
    flight_stats = records.groupBy("user_id").agg(
        count("*").alias("flights"),
        count_if("is_non_stop").alias("non_stop"),
        count_if(weekday("flight_date") >= 5).alias("weekend"),
        avg(log(valid_fare_or_null(F.col("total_fare")))).alias("log_fare"),
        avg(log("segments_distance")).alias("log_miles"),
    )
    flight_count = F.col("flights")
    age = when(F.col("age").between(*_PLAUSIBLE_AGES), F.col("age") / 10)

    def rate_features(count_col: str) -> list[Column]:
        """Return the Laplace-smoothed rate and the z-score of the raw rate against 0.5."""
        return [
            (F.col(count_col) + 1) / (flight_count + 2),
            (2 * F.col(count_col) - flight_count) / sqrt(flight_count),
        ]

    features = [
        *(age, (age - 4) ** 2, age.isNull()),
        *(log1p(flight_count), flight_count.isNull()),
        *(
            F.col("log_fare"),
            isnull("log_fare"),
            F.col("log_miles"),
            isnull("log_miles"),
        ),
        *rate_features("non_stop"),
        *rate_features("weekend"),
    ]
    feature_array = array(
        *(coalesce(feature.cast("double"), lit(0.0)) for feature in features)
    )
    return users.join(flight_stats, "user_id", "left").select(
        "user_id", "user_type", array_to_vector(feature_array).alias("features")
    )


def classify_personas(users: DataFrame, records: DataFrame) -> DataFrame:
    """Predict each user's persona by multinomial logistic regression on age and flight history.

    The prediction is returned as ``predicted_type``. ``subset`` is ``train``, ``test``, or
    ``unlabelled`` when the user's type is not a known persona.
    """
    personas = lit(list(PERSONAS))
    subset = (
        when(isnull("label") | (F.col("label") < 0), "unlabelled")
        .when(F.col("user_id") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    dataset = checkpoint_reliably(
        _build_persona_features(users, records)
        .withColumn("label", array_position(personas, F.col("user_type")) - 1)
        .withColumn("subset", subset)
    )
    train_df = dataset.filter(F.col("subset") == "train")
    if train_df.isEmpty():
        predictions = dataset.withColumn("prediction", lit(None))
    else:
        classifier = LogisticRegression(
            family="multinomial", regParam=0.005, maxIter=25, tol=1e-4
        )
        predictions = classifier.fit(train_df).transform(dataset)
    predicted_type = personas[F.col("prediction").cast("int")].alias("predicted_type")
    return predictions.select("user_id", "user_type", "subset", predicted_type)


def _fit_best_kmeans(
    features_df: DataFrame, k: int, target_cost: float, seed: int
) -> KMeansModel:
    """Fit k-means, retrying with new seeds until no cluster is empty and ``target_cost`` is met.

    A poor initialisation can waste a cluster on outliers or leave one empty. If no attempt
    qualifies, the model with the lowest training cost is returned.
    """
    candidates = []
    for attempt in range(_MAX_KMEANS_ATTEMPTS):
        model = KMeans(k=k, seed=seed + attempt, maxIter=100, tol=1e-3).fit(features_df)
        non_empty_clusters = sum(size > 0 for size in model.summary.clusterSizes)
        if non_empty_clusters == k and model.summary.trainingCost <= target_cost:
            return model
        candidates.append(model)
    return min(candidates, key=lambda model: model.summary.trainingCost)


def segment_travellers(
    records: DataFrame, num_segments: int = 3, seed: int = 0
) -> DataFrame:
    """Assign each traveller a k-means ``segment`` by flight count, mean fare and non-stop share."""
    travellers = checkpoint_reliably(
        records.filter(is_valid_fare(F.col("total_fare")))
        .groupBy("user_id")
        .agg(
            count("*").alias("flights"),
            avg("total_fare").alias("mean_fare"),
            (count_if("is_non_stop") / count("*")).alias("non_stop_share"),
        )
    )
    features = (log("flights"), F.col("mean_fare"), F.col("non_stop_share"))
    num_clusters = travellers.select(*features).distinct().limit(num_segments).count()
    if num_clusters < 2:
        return travellers.withColumn("segment", lit(0))
    feature_stats = travellers.agg(
        *(
            struct(avg(col), stddev_pop(col), F.min(col) < F.max(col))
            for col in features
        )
    ).first()
    standardised = (
        (col - mean) / stddev if has_variance and stddev else lit(0.0)
        for col, (mean, stddev, has_variance) in zip(features, feature_stats)
    )
    features_df = travellers.withColumn(
        "features", array_to_vector(array(*standardised))
    )
    total_variance = travellers.count() * sum(
        has_variance for _, _, has_variance in feature_stats
    )
    model = _fit_best_kmeans(
        features_df,
        num_clusters,
        _TARGET_UNEXPLAINED_VARIANCE_RATIO * total_variance,
        seed,
    )
    return model.transform(features_df).select(
        *travellers.columns, F.col("prediction").alias("segment")
    )
