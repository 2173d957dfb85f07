"""Models that predict offer fares and forecast each route's cheapest fare.

Both models use log fares, so effects are multiplicative and outliers such as a 20x data entry error
have little impact. Both hold out the last week of flight dates and never train on its fares.
"""

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    date_from_unix_date,
    datediff,
    exp,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    median,
    unix_date,
    weekday,
    when,
)

from farecraft.functions.segments import count_segments, first_segment, summed_distance
from farecraft.functions.values import utc_date
from farecraft.operators.fares import min_daily_fares
from farecraft.operators.offers import deduplicate_offers, filter_priced_offers
from farecraft.operators.skew import skew_safe_join
from farecraft.schemas import ROUTE, ROUTE_DAY
from farecraft.session import checkpoint_reliably

HOLDOUT_DAYS = 7

_CATEGORICAL_FEATURES = ["airline", "legs", "weekday", "notice", "has_miles"]
_NUMERIC_FEATURES = ["log_miles", "log_miles_squared"]
# Shrinkage prior: a route with this many offers has its correction halved.
_ROUTE_PRIOR_OFFERS = 3
# Residuals are clipped to this magnitude (natural log scale) to limit the influence of outliers.
_MAX_RESIDUAL = 0.7


def _clamp(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))


def _holdout_start_date(df: DataFrame, days: int) -> Column:
    max_epoch_day = df.agg(F.max(unix_date("flight_date"))).first()[0] or 0
    return date_from_unix_date(lit(max_epoch_day - days + 1))


def _build_offer_features(itineraries: DataFrame) -> DataFrame:
    """Build the model features. Missing numerics are imputed as 0 and flagged by ``has_miles``."""
    reported_distance = when(
        col("total_travel_distance") > 0, col("total_travel_distance")
    )
    days_ahead = greatest(datediff("flight_date", utc_date("searched_at")), lit(0))
    base_features = deduplicate_offers(
        filter_priced_offers(itineraries),
        *ROUTE_DAY,
        "total_fare",
        coalesce(reported_distance, summed_distance("segments_distance")).alias(
            "miles"
        ),
        floor(2 * log1p(days_ahead)).alias("notice"),
        first_segment("segments_airline_code").alias("airline"),
        count_segments("segments_departure_airport_code").alias("legs"),
    )
    log_miles = coalesce(log1p("miles"), lit(0.0))
    return checkpoint_reliably(base_features).withColumns(
        {
            "log_miles": log_miles,
            "log_miles_squared": log_miles**2,
            "has_miles": isnotnull("miles"),
            "weekday": weekday("flight_date"),
        }
    )


def predict_fares(
    itineraries: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Return a ``predicted_fare`` for each holdout offer, training on earlier flight dates.

    A ridge regression on distance, airline, stops, weekday and lead time is corrected by each
    route's mean residual, shrunk towards zero to stabilize rare and unseen routes. It is fitted on
    count-weighted group means, so the training set does not grow with repeated searches.
    """
    offers = _build_offer_features(itineraries)
    is_held_out = col("flight_date") >= _holdout_start_date(offers, holdout_days)
    test = offers.filter(is_held_out)
    train = checkpoint_reliably(
        offers.filter(~is_held_out)
        .groupBy(*ROUTE, *_CATEGORICAL_FEATURES)
        .agg(
            count("*").alias("offers"),
            avg(log("total_fare")).alias("log_fare"),
            *(avg(name).alias(name) for name in _NUMERIC_FEATURES),
        )
    )
    min_log_fare, max_log_fare = train.agg(F.min("log_fare"), F.max("log_fare")).first()
    if min_log_fare is None:
        return test.limit(0).selectExpr(
            "itinerary_id", "total_fare", "total_fare predicted_fare"
        )
    stages = [
        FeatureHasher(
            inputCols=_CATEGORICAL_FEATURES,
            categoricalCols=_CATEGORICAL_FEATURES,
            outputCol="kind",
            numFeatures=512,
        ),
        VectorAssembler(inputCols=[*_NUMERIC_FEATURES, "kind"], outputCol="features"),
        LinearRegression(
            labelCol="log_fare", weightCol="offers", regParam=1e-4, solver="normal"
        ),
    ]
    model = Pipeline(stages=stages).fit(train)
    residual = _clamp(
        col("log_fare") - col("prediction"), -_MAX_RESIDUAL, _MAX_RESIDUAL
    )
    correction = F.sum(residual * col("offers")) / (
        F.sum("offers") + _ROUTE_PRIOR_OFFERS
    )
    corrections = (
        model.transform(train).groupBy(*ROUTE).agg(correction.alias("correction"))
    )
    log_fare = col("prediction") + coalesce("correction", lit(0.0))
    predicted_fare = exp(_clamp(log_fare, min_log_fare, max_log_fare)).alias(
        "predicted_fare"
    )
    predictions = skew_safe_join(model.transform(test), corrections, ROUTE)
    return predictions.select("itinerary_id", "total_fare", predicted_fare)


def forecast_fares(
    itineraries: DataFrame, horizon_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Return each route's ``forecast_fare`` and ``actual_fare`` for the holdout flight dates.

    The forecast is the route's historical median fare times a weekday factor shared by all routes.
    The median pools both directions, which reduces variance for the many routes with sparse data.
    """
    fares = checkpoint_reliably(min_daily_fares(itineraries, "actual_fare"))
    holdout_start = _holdout_start_date(fares, horizon_days)
    airport_pair_window = Window.partitionBy(least(*ROUTE), greatest(*ROUTE))
    history = (
        fares.filter(col("flight_date") < holdout_start)
        .withColumn("log_fare", log("actual_fare"))
        .withColumn("level", median("log_fare").over(airport_pair_window))
    )
    residual = _clamp(col("log_fare") - col("level"), -_MAX_RESIDUAL, _MAX_RESIDUAL)
    weekday_effects = history.groupBy(weekday("flight_date").alias("weekday")).agg(
        avg(residual).alias("weekday_effect")
    )
    forecast_date = explode(
        array(*(date_add(holdout_start, offset) for offset in range(horizon_days)))
    )
    log_forecast = col("level") + coalesce("weekday_effect", lit(0.0))
    return (
        history.select(*ROUTE, "level")
        .distinct()
        .withColumn("flight_date", forecast_date)
        .withColumn("weekday", weekday("flight_date"))
        .join(broadcast(weekday_effects), "weekday", "left")
        .join(
            fares.filter(col("flight_date") >= holdout_start), list(ROUTE_DAY), "left"
        )
        .select(*ROUTE_DAY, "actual_fare", exp(log_forecast).alias("forecast_fare"))
    )
