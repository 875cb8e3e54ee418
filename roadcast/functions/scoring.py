"""Linear class scores and arg-max prediction as array expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equally long double arrays, summed in slot order."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def class_scores(weight_matrix: Column, features: Column) -> Column:
    """One score per class: the rows of ``weight_matrix`` (class order) dotted with the features."""
    return F.transform(weight_matrix, lambda w: dot(w, features))


def _with_value(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of ``value``, which is computed once however often ``then`` uses it, also inside of array functions."""
    return F.transform(F.array(value), then)[0]


def predict(weight_matrix: Column, features: Column) -> Column:
    """The class with the highest score; the lowest class wins a tie."""
    highest = _with_value(class_scores(weight_matrix, features), lambda scores: F.array_position(scores, F.array_max(scores)))
    return (highest - 1).cast("int")


def log_loss(weight_matrix: str, features: str, label: str) -> Column:
    """Minus the logarithm of the probability that the model gives to the label."""

    def loss(excess: Column) -> Column:
        total = lambda highest: F.aggregate(excess, F.lit(0.0), lambda total, z: total + F.exp(z - highest))
        return _with_value(F.array_max(excess), lambda highest: highest + F.log(total(highest)))

    def over_label(scores: Column) -> Column:
        return _with_value(F.element_at(scores, F.col(label) + 1), lambda own: F.transform(scores, lambda z: z - own))

    return _with_value(_with_value(class_scores(F.col(weight_matrix), F.col(features)), over_label), loss)
