"""Predict whether an order will be paid, using logistic regression on the cart's discount, price and time of day."""

from __future__ import annotations

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studylake.functions.days import day_date
from studylake.models.quality import (
    QUALITY_SCHEMA,
    chance,
    hold_out_latest_day,
    evaluate_predictions,
)
from studylake.operators.ranking import first_row_per_group
from studylake.sources.logs import RecordSource
from studylake.storage.location import Location
from studylake.storage.scratch import materialize
from studylake.storage.versioned import VersionedTable

ORDER_KEY = ["orderid", "dn"]
REGULARIZATION = 0.005
# Cart features. Values are binned so that any number of orders aggregates into a small set of training rows.
_DERIVED_COLUMNS = {
    "discount_share": "round(least(greatest(coalesce(double(try_divide(discount, sellmoney)), 0), 0), 1), 2)",
    "log_price": "round(log1p(greatest(coalesce(sellmoney, 0), 0)), 1)",
    "no_price": "sellmoney IS NULL",
    "no_discount": "discount IS NULL",
    "day_part": "coalesce(pmod(unix_seconds(createtime), 86400) DIV 10800, -1)",
}
_INTERCEPT = "intercept"


def _with_derived_columns(orders: DataFrame) -> DataFrame:
    return orders.withColumns(
        {name: F.expr(expr) for name, expr in _DERIVED_COLUMNS.items()}
    )


def _feature_columns() -> dict[str, Column]:
    numeric_exprs = {name: name for name in _DERIVED_COLUMNS if name != "day_part"}
    one_hot_exprs = {
        f"from_hour_{3 * bucket}": f"day_part = {bucket}" for bucket in range(8)
    }
    return {
        name: F.expr(f"double({expr})")
        for name, expr in (numeric_exprs | one_hot_exprs).items()
    }


class CartModel:
    """Persisted model: a table of feature weights and the latest evaluation metrics."""

    def __init__(self, model_dir: Location):
        self.weights = VersionedTable(
            model_dir / "weights", "feature string, weight double"
        )
        self.quality = VersionedTable(model_dir / "quality", QUALITY_SCHEMA)

    def train(self, orders: DataFrame) -> None:
        """Fit and save the model from orders with ``discount``, ``sellmoney``, ``createtime`` and ``paid``."""
        spark = orders.sparkSession
        # Add one paid and one unpaid order with null inputs so the fit is always well-defined.
        prior = spark.sql("VALUES (true), (false) AS prior(paid)")
        bin_counts = (
            _with_derived_columns(orders.unionByName(prior, allowMissingColumns=True))
            .groupBy(*_DERIVED_COLUMNS, "paid")
            .count()
        )
        features = array_to_vector(F.array(*_feature_columns().values())).alias(
            "features"
        )
        examples = materialize(bin_counts).select(
            features, F.expr("double(paid) AS label"), "count"
        )
        model = LogisticRegression(
            weightCol="count", regParam=REGULARIZATION, tol=1e-5
        ).fit(examples)
        weights = {
            "feature": [_INTERCEPT, *_feature_columns()],
            "weight": [model.intercept, *model.coefficients.toArray()],
        }
        self.weights.replace(spark.createDataFrame(pa.table(weights)).hint("rebalance"))

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add ``p_paid`` to orders using the saved model."""
        weights = dict(self.weights.read().collect())
        logit = weights[_INTERCEPT] + sum(
            weights[name] * feature for name, feature in _feature_columns().items()
        )
        return _with_derived_columns(orders).select(
            *orders.columns, chance(logit).alias("p_paid")
        )


def label_orders(source: RecordSource) -> DataFrame:
    """Return each order's earliest cart record, labelled with whether the order was ``paid`` on any day."""
    fields = ["dt", "createtime", "discount", "sellmoney"]
    carts = (
        source.records("cart", *ORDER_KEY, *fields)
        .dropna(subset=ORDER_KEY)
        .filter(day_date().isNotNull())
    )
    paid_orders = (
        source.records("course_pay", *ORDER_KEY)
        .distinct()
        .withColumn("paid", F.lit(True))
    )
    orders = first_row_per_group(
        carts, ORDER_KEY, [F.asc_nulls_last(name) for name in fields]
    )
    return orders.join(paid_orders, ORDER_KEY, "left").fillna(False, "paid")


def score_latest_day(source: RecordSource, model: CartModel) -> DataFrame:
    """Hold out the latest day, train on the rest, save the holdout metrics, and return the scored holdout orders."""
    split = hold_out_latest_day(
        label_orders(source).selectExpr(
            "*", "int(paid) AS hits", "int(NOT paid) AS misses"
        )
    )
    model.train(split.training)
    predictions = model.predict(split.test)
    model.quality.replace(evaluate_predictions(predictions, "p_paid", split.base_rate))
    return predictions.select(*ORDER_KEY, "paid", "p_paid")
