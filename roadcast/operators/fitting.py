"""Speed classifiers fitted by Spark ML: many targets in one fit, or each target in a fit of its own.

A target's weights only meet its own examples. So one logistic regression over (target, slot) features has
the same best weights for each target as a regression of its own, and fits a thousand targets in
the passes that one would take. Examples weigh as much as their target has few of them, so that no target
is fitted at the cost of another.
"""

from __future__ import annotations

import math
from multiprocessing.pool import ThreadPool
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Interaction, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.functions.scoring import log_loss
from roadcast.session import fresh_path, work_dir

N_CLASSES = 11
N_FEATURES = 15
#: Groups of one fit; its weights, 165 a group, pass through the driver.
GROUPS_PER_FIT = 1000
#: Passes over the examples, at most.
MAX_ITER = 200
#: Examples of a task, roughly: every pass runs a task for each part.
PART = 20_000
#: Fits that run at a time: passes over few examples would leave most of a cluster idle.
FITS_AT_A_TIME = 8
#: The same for fits of one target, whose passes are a single short task each.
SINGLE_FITS_AT_A_TIME = 24


def _estimator(max_iter: int, weight: str | None = None) -> LogisticRegression:
    """Multinomial regression without intercept or penalty."""
    regression = LogisticRegression(featuresCol="vector", family="multinomial", fitIntercept=False, regParam=0.0, maxIter=max_iter, tol=1e-6)
    return regression.setWeightCol(weight) if weight else regression


def _nominal(column, n_values: int, name: str):
    """A column of 0 .. n_values - 1, which tells Spark ML how many values there are, also of those absent."""
    return column.cast("double").alias(name, metadata={"ml_attr": {"type": "nominal", "num_vals": n_values}})


def _weight_types(keys: DataFrame) -> str:
    return ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in keys.schema) + ", speed_class int, weights array<double>"


def _weight_rows(spark: SparkSession, keys: DataFrame, weights: dict[tuple, np.ndarray]) -> DataFrame:
    if not weights:
        return spark.createDataFrame([], _weight_types(keys))
    columns = {name: pa.array([key[i] for key in weights for _ in range(N_CLASSES)]) for i, name in enumerate(keys.columns)}
    flat = np.concatenate([matrix.ravel() for matrix in weights.values()])
    columns["speed_class"] = pa.array(np.tile(np.arange(N_CLASSES, dtype=np.int32), len(weights)))
    columns["weights"] = pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, N_FEATURES, dtype=np.int32), flat)
    return spark.createDataFrame(pa.table(columns), _weight_types(keys))


def fit_together(train_rows: DataFrame, keys: list[str], max_iter: int = MAX_ITER, apart: str | None = None) -> DataFrame:
    """One model for each group of ``keys``, up to a thousand in one fit: rows (*keys, speed_class, weights) for every class.

    A group's mean log-loss is never above that of all-zero weights, which stand for it where a fit ended higher.
    Groups of one fit take the same steps, so their rows have a slight influence on each other's weights; groups that differ
    in the key ``apart`` are in different fits and have none.
    Spark ML gives no weight to a slot that is the same in all fitted rows.
    """
    spark = train_rows.sparkSession
    root = fresh_path(spark, "fits")
    rows = train_rows.select(*keys, "features", "label")
    groups = sorted(rows.groupBy(*keys).agg(F.count("*").alias("n")).collect(), key=lambda row: tuple(map(str, row)))
    fits: dict = {}
    for row in groups:
        fits.setdefault(row[apart] if apart else None, []).append(row)
    chunks = [of_one[start : start + GROUPS_PER_FIT] for of_one in fits.values() for start in range(0, len(of_one), GROUPS_PER_FIT)]
    if not chunks:
        return _weight_rows(spark, rows.select(*keys), {})
    _store_by_fit(rows, keys, chunks, f"{root}/rows")
    stored = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in rows.schema) + ", place int, weight double, part int"
    slots = [f"slot_{i}" for i in range(N_FEATURES)]

    def fit(number: int) -> None:
        together = chunks[number]
        chunk = [tuple(row)[:-1] for row in together]
        own = spark.read.schema(stored).parquet(f"{root}/rows/fit={number}")
        placed = own.repartitionById(sum(row.n for row in together) // PART + 1, "part")
        placed = placed.sortWithinPartitions("place", "features", "label")  # sums in one order give the same weights again
        columns = placed.select(
            _nominal(F.col("label"), N_CLASSES, "label"), "weight",
            _nominal(F.col("place"), len(chunk) + 1, "place"), *[F.col("features")[i].alias(slot) for i, slot in enumerate(slots)],
        )
        columns = VectorAssembler(inputCols=slots, outputCol="slots").transform(columns)
        columns = Interaction(inputCols=["place", "slots"], outputCol="vector").transform(columns)
        # Every pass sends its plan to each task: so without the steps before it, and without the names of a vector's thousands of places.
        unnamed = columns.select(F.col("vector").alias("vector", metadata={}), "label", "weight").checkpoint()
        model = _estimator(max_iter, "weight").fit(unnamed)
        matrix = model.coefficientMatrix.toArray().reshape(N_CLASSES, len(chunk) + 1, N_FEATURES)  # Spark ML takes a column of one value for a number
        fitted = {key: matrix[:, i] for i, key in enumerate(chunk)}
        losses = mean_log_loss(own, _weight_rows(spark, rows.select(*keys), fitted), keys)
        for row in losses.where(~(F.col("log_loss") <= math.log(N_CLASSES))).select(*keys).collect():
            fitted[tuple(row)] = np.zeros((N_CLASSES, N_FEATURES))
        _weight_rows(spark, rows.select(*keys), fitted).coalesce(1).write.parquet(f"{root}/weights/fit={number}")

    with ThreadPool(FITS_AT_A_TIME) as pool:
        pool.map(inheritable_thread_target(spark)(fit), range(len(chunks)))
    return spark.read.schema(_weight_types(rows.select(*keys))).parquet(*[f"{root}/weights/fit={number}" for number in range(len(chunks))])


def _store_by_fit(rows: DataFrame, keys: list[str], chunks: list[list], path: str) -> None:
    """Write the rows once, a folder for each fit, so that a fit reads its own rows only.

    Adds each group's ``place`` in its fit, the ``weight`` of its examples, and the ``part`` of the fit's rows that an example is in.
    """
    places = []
    for number, together in enumerate(chunks):
        before, parts = 0, sum(row.n for row in together) // PART + 1
        for place, row in enumerate(together):
            places.append((*tuple(row)[:-1], number, place, 1.0 / row.n, before // PART, row.n // PART + 1, parts))
            before += row.n
    types = ", ".join(f"{key} {rows.schema[key].dataType.simpleString()}" for key in keys)
    placed = rows.join(rows.sparkSession.createDataFrame(places, f"{types}, fit int, place int, weight double, first int, width int, parts int"), keys)
    # A group with more examples than a part holds is spread over several.
    part = F.pmod(F.col("first") + F.pmod(F.xxhash64("features", "label"), F.col("width")), F.col("parts")).cast("int")
    placed = placed.select(*rows.columns, "fit", "place", "weight", part.alias("part"))
    placed.repartition("fit", "part").write.partitionBy("fit").parquet(path)


def mean_log_loss(rows: DataFrame, weights: DataFrame, keys: list[str]) -> DataFrame:
    """Each group's mean log-loss on ``rows``: (*keys, log_loss)."""
    matrices = weights.groupBy(*keys).agg(F.transform(F.array_sort(F.collect_list(F.struct("speed_class", "weights"))), lambda c: c["weights"]).alias("W"))
    return rows.join(matrices, keys).groupBy(*keys).agg(F.avg(log_loss("W", "features", "label")).alias("log_loss"))


def model_path(root: str, target_id: str) -> str:
    return f"{root}/{quote(target_id, safe='')}"


def fit_apart(spark: SparkSession, rows_path: str, targets: list[str], models_root: str, max_iter: int = MAX_ITER) -> DataFrame:
    """Fit each target on its own and save Spark ML's model of it under ``models_root``; returns the weights as saved.

    ``rows_path`` holds the training rows, a folder for each target, so that a fit reads its own rows only.
    """
    work_dir(spark)  # where the checkpoints go
    stored = spark.read.schema("features array<double>, label int, target_id string").parquet(rows_path)

    def fit(target: str) -> None:
        own = stored.where(F.col("target_id") == target).select(array_to_vector("features").alias("vector"), _nominal(F.col("label"), N_CLASSES, "label"))
        # Every pass sends its plan to a task: so without the steps before it.
        _estimator(max_iter).fit(own.coalesce(1).checkpoint()).write().save(model_path(models_root, target))

    with ThreadPool(SINGLE_FITS_AT_A_TIME) as pool:
        pool.map(inheritable_thread_target(spark)(fit), targets)
    return _weight_rows(spark, stored.select("target_id"), saved_matrices(spark, models_root) if targets else {})


def saved_matrices(spark: SparkSession, models_root: str) -> dict[tuple, np.ndarray]:
    """The coefficients of all of Spark ML's models saved under ``models_root``, by target, read in one job."""
    models = spark.read.parquet(f"{models_root}/*/data").select("coefficientMatrix", F.col("_metadata.file_path").alias("path"))
    # The path comes encoded as a URL, the target in it once more by ``model_path``.
    return {(unquote(unquote(row.path.split("/")[-3])),): row.coefficientMatrix.toArray() for row in models.collect()}
