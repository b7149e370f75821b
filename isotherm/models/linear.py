"""Express fitted models as native column expressions, so scoring needs no UDF."""

import json
from collections.abc import Iterable, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F


def feature_vector(features: Sequence[Column]) -> Column:
    """Assemble the ``features`` vector column that MLlib estimators expect."""
    return array_to_vector(F.array(*(x.cast("double") for x in features))).alias(
        "features"
    )


def linear_term(model, features: Iterable[Column]) -> Column:
    """Return the model's intercept plus the dot product of its coefficients and the features."""
    terms = (
        x.cast("double") * float(weight)
        for x, weight in zip(features, model.coefficients)
    )
    return sum(terms, F.lit(float(model.intercept)))


def nested_literal(parameters: list | dict, data_type: str) -> Column:
    """Encode nested parameters as one literal, which is much faster to build than one per value."""
    return F.from_json(F.lit(json.dumps(parameters)), data_type)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
