"""Predict a listing's nightly price from its location, room type and other attributes.

Price effects are multiplicative, so the model is additive on a log scale. Room type, borough and
neighbourhood have unbounded cardinality, so their effects are joined from lookup tables. Each
effect is the category's mean residual, shrunk towards zero when it has few listings. A ridge
regression fits the effect of each numeric feature's order of magnitude.
"""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstlook.analyses.listings import deduplicate_listings
from firstlook.concurrency import run_concurrently
from firstlook.functions.arithmetic import clamp
from firstlook.functions.sql import literal
from firstlook.operators.quantiles import exact_quantiles
from firstlook.operators.reshape import aggregate
from firstlook.operators.skew import join_group_stats
from firstlook.sources.schemas import LISTING_MEASURES
from firstlook.storage.scratch import checkpoint_and_measure

# Categorical features in fit order, mapped to the listing count at which an effect shrinks by half.
CATEGORY_SHRINKAGE = {
    "room_type": 0.01,
    "neighbourhood_group": 0.01,
    "neighbourhood": 5,
}

NUMERIC_FEATURES = tuple(name for name in LISTING_MEASURES if name != "price")

RIDGE_PENALTY = 0.001

# Logs of the smallest and largest positive prices that fit in a bigint.
_LOG_PRICE_RANGE = (0, 44)


def predict_prices(listings: DataFrame, held_out: str = "id % 5 = 0") -> DataFrame:
    """Return ``id``, ``price``, ``held_out`` and ``predicted_price`` for each listing.

    The model is trained on listings with a positive price for which ``held_out`` is false. Errors
    are absolute differences of log prices; the baseline always predicts the median training price.
    """
    features_df, metrics = checkpoint_and_measure(
        deduplicate_listings(
            listings, "price", *CATEGORY_SHRINKAGE, *NUMERIC_FEATURES
        ).selectExpr(
            "id",
            "price",
            f"{held_out} AS held_out",
            f"if(price > 0 AND NOT ({held_out}), ln(price), NULL) AS label",
            *(f"lower(trim({name})) AS {name}" for name in CATEGORY_SHRINKAGE),
            *(
                f"if({name} >= 0, int(rint(log1p({name}))), NULL) AS {name}"
                for name in NUMERIC_FEATURES
            ),
        ),
        mean="coalesce(avg(label), 0)",
    )
    fitted_df, [median] = run_concurrently(
        features_df.sparkSession,
        lambda: _fit_effects(features_df.withColumn("fitted", F.lit(metrics["mean"]))),
        lambda: exact_quantiles(
            features_df.filter("label IS NOT NULL"), ["price"], [0.5]
        ).collect(),
    )
    return _score_predictions(fitted_df, log_median=math.log(median.value or 1))


def _fit_effects(df: DataFrame) -> DataFrame:
    """Fit each effect in turn on the current residuals and add it to ``fitted``."""
    for name, shrinkage in CATEGORY_SHRINKAGE.items():
        effect_expr = f"sum(label - fitted) / (count(*) + {shrinkage}D) AS effect"
        effects_df = aggregate(df.filter("label IS NOT NULL"), [name], effect_expr)
        df = join_group_stats(df, effects_df, [name], "left").selectExpr(
            "* EXCEPT (fitted, effect)", "fitted + coalesce(effect, 0) AS fitted"
        )
    numeric_effects_expr = _fit_numeric_features(df.filter("label IS NOT NULL"))
    return df.withColumn("fitted", F.expr(f"fitted + {numeric_effects_expr}"))


def _fit_numeric_features(train_df: DataFrame) -> str:
    """Fit the ridge regression and return its prediction as a SQL expression Spark can compile.

    Listings with identical features are aggregated into one weighted row, which gives the same
    least-squares fit from a table that barely grows with the input.
    """
    weighted_df, metrics = checkpoint_and_measure(
        aggregate(
            train_df,
            NUMERIC_FEATURES,
            "avg(label - fitted) AS label",
            "count(*) AS weight",
        ),
        spread="coalesce(max(label) - min(label), 0)",
    )
    if metrics["spread"] < 1e-6:
        return literal(0.0)
    feature_exprs = []
    for name in NUMERIC_FEATURES:
        feature_exprs += [f"double(coalesce({name}, 0))", f"double({name} IS NULL)"]
    features_col = array_to_vector(F.expr(f"array({', '.join(feature_exprs)})")).alias(
        "features"
    )
    regression = LinearRegression(
        solver="normal", regParam=RIDGE_PENALTY, weightCol="weight"
    )
    model = regression.fit(weighted_df.select("label", "weight", features_col))
    terms = (
        f"{literal(float(coefficient))} * {feature_expr}"
        for coefficient, feature_expr in zip(
            model.coefficients.toArray(), feature_exprs
        )
    )
    return " + ".join([literal(model.intercept), *terms])


def _score_predictions(df: DataFrame, log_median: float) -> DataFrame:
    log_actual_expr = "if(held_out AND price > 0, ln(price), NULL)"
    return df.selectExpr(
        "*", f"{clamp('fitted', *_LOG_PRICE_RANGE)} AS bounded"
    ).selectExpr(
        "id",
        "price",
        "held_out",
        "exp(bounded) AS predicted_price",
        f"abs(bounded - {log_actual_expr}) AS error",
        f"abs({literal(log_median)} - {log_actual_expr}) AS baseline_error",
    )
