"""Fitting laws on a learnable series, expression scoring, registry replay and integrity."""

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from roadcast.plans import training as Tr
from roadcast.plans import queries as Q
from roadcast.functions.scoring import log_loss, predict
from roadcast.operators import models as M
from roadcast.operators import fitting

UTC = dt.timezone.utc


def _learnable(n=400, seed=7):
    """Made-up examples: speeds of free flow (30..59) or jams (0..9) with neighbour lags that follow."""
    rng = np.random.default_rng(seed)
    jam = rng.random(n) < 0.5
    base = np.where(jam, rng.integers(0, 10, n), rng.integers(30, 60, n)).astype(float)
    x = np.clip(base[:, None] + rng.normal(0, 4, (n, 15)), 0, None)
    x[rng.random((n, 15)) < 0.1] = -1.0
    y = np.minimum(10, (base // 10).astype(int))
    return x, y


def mean_log_loss(w, x, y):
    z = x @ w.T
    return float(np.mean(np.log(np.exp(z - z.max(axis=1, keepdims=True)).sum(axis=1)) + z.max(axis=1) - z[np.arange(len(y)), y]))


def _fitted(spark, groups):
    """Weights of each group of made-up examples, all fitted together."""
    t0 = dt.datetime(2026, 3, 10, tzinfo=UTC)
    rows = [(name, t0 + dt.timedelta(minutes=i), v.tolist(), int(c)) for name, (x, y) in groups.items() for i, (v, c) in enumerate(zip(x, y))]
    weights = M.fit_models(spark.createDataFrame(rows, "target_id string, anchor_ts timestamp, features array<double>, label int"))
    found = {}
    for row in weights.orderBy("speed_class").collect():
        found.setdefault(row.target_id, []).append(row.weights)
    return {name: np.array(w) for name, w in found.items()}


def test_fit_law_and_accuracy(spark):
    x, y = _learnable()
    w = _fitted(spark, {"0005": (x, y)})["0005"]
    assert w.shape == (11, 15) and np.isfinite(w).all()
    assert mean_log_loss(w, x, y) <= math.log(11)
    # Without an intercept the arg-max is blind to scaling the features, so the
    # majority class is out of reach here; the fit must still beat chance.
    acc = np.mean(np.argmax(x @ w.T, axis=1) == y)
    assert acc > 2.0 / 11


def test_a_joint_fit_reaches_the_loss_of_single_fits(spark):
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.linalg import Vectors

    groups = {f"t{i}": _learnable(n, seed=i) for i, n in enumerate((300, 40, 900))}
    together = _fitted(spark, groups)
    assert together.keys() == groups.keys()
    for name, (x, y) in groups.items():
        df = spark.createDataFrame([(Vectors.dense(r), float(c)) for r, c in zip(x, y)], ["features", "label"])
        meta = {"ml_attr": {"type": "nominal", "num_vals": 11}}
        df = df.withColumn("label", F.col("label").alias("label", metadata=meta))
        lr = LogisticRegression(family="multinomial", fitIntercept=False, regParam=0.0, maxIter=100, tol=1e-6)
        alone = mean_log_loss(lr.fit(df).coefficientMatrix.toArray(), x, y)
        assert mean_log_loss(together[name], x, y) <= alone + 0.02, name


def test_fit_models_in_spark_and_expression_scoring(spark):
    x, y = _learnable(300)
    t0 = dt.datetime(2026, 3, 10, tzinfo=UTC)
    rows = [("0005", t0 + dt.timedelta(minutes=i), [float(v) for v in x[i]], int(y[i])) for i in range(len(y))]
    rows += [("0010", t0, [1.0] * 15, 3)]
    df = spark.createDataFrame(rows, "target_id string, anchor_ts timestamp, features array<double>, label int")
    weights = M.fit_models(df)
    assert weights.count() == 22
    w = np.array([r["weights"] for r in weights.filter("target_id = '0005'").orderBy("speed_class").collect()])
    assert mean_log_loss(w, x, y) <= math.log(11)
    matrices = M.weight_matrices(weights, ["target_id"])
    scored = df.filter("target_id = '0005'").join(matrices, "target_id").select(
        "anchor_ts", predict(F.col("W"), F.col("features")).alias("p")
    )
    got = [r["p"] for r in scored.orderBy("anchor_ts").collect()]
    assert got == list(np.argmax(x @ w.T, axis=1))


def test_ties_go_to_lowest_class(spark):
    df = spark.createDataFrame([([[0.0] * 2, [1.0, 0.0], [0.0, 1.0]], [1.0, 1.0])], "W array<array<double>>, f array<double>")
    assert df.select(predict(F.col("W"), F.col("f")).alias("p")).first()["p"] == 1


def test_scores_of_a_row_are_computed_once(spark):
    df = spark.createDataFrame([([[0.0] * 2, [1.0, 0.0], [0.0, 3.0]], [1.0, 1.0], 1)], "W array<array<double>>, f array<double>, label int")
    for value, expected in ((predict(F.col("W"), F.col("f")), 2), (log_loss("W", "f", "label"), math.log(1 + math.exp(-1) + math.exp(2)))):
        found = df.select(value.alias("x"))
        assert found._jdf.queryExecution().analyzed().toString().count("zip_with(") == 1
        assert abs(found.first().x - expected) < 1e-12


def test_fits_that_are_apart_run_at_a_time_and_equal_those_run_alone(spark, monkeypatch):
    running, most = [], []
    estimator = fitting._estimator

    def noted(*args):
        made = estimator(*args)
        fit = made._fit

        def fit_noted(rows):
            running.append(1)
            most.append(len(running))
            try:
                return fit(rows)
            finally:
                running.pop()

        made._fit = fit_noted
        return made

    monkeypatch.setattr(fitting, "_estimator", noted)
    rows = [("0005", day, v.tolist(), int(c)) for day in (1, 2, 3) for v, c in zip(*_learnable(60, seed=day))]
    train = spark.createDataFrame(rows, "target_id string, day int, features array<double>, label int")
    keys = ["target_id", "day", "speed_class"]
    joint = M.fit_models(train, max_iter=10, keys=("target_id", "day"), apart="day").orderBy(*keys).collect()
    assert max(most) > 1
    alone = [row for day in (1, 2, 3) for row in M.fit_models(train.where(F.col("day") == day), max_iter=10, keys=("target_id", "day"), apart="day").orderBy(*keys).collect()]
    assert joint == sorted(alone, key=lambda row: (row.target_id, row.day, row.speed_class))


def test_more_fits_do_not_read_the_examples_more_often(spark, monkeypatch):
    monkeypatch.setattr(fitting, "GROUPS_PER_FIT", 1)
    read = spark.sparkContext.accumulator(0)

    def noted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    rows = spark.createDataFrame([(f"{i % 6}", [float(i % 7)] * 15, i % 4) for i in range(60)], "target_id string, features array<double>, label int")
    weights = fitting.fit_together(rows.mapInPandas(noted, rows.schema), ["target_id"], max_iter=2)
    assert weights.count() == 6 * fitting.N_CLASSES
    assert read.value <= 2 * 60


def _versions(spark):
    rows = [
        ("0005", "v1", dt.datetime(2026, 3, 1, tzinfo=UTC), 0.5, "p1"),
        ("0005", "v2", dt.datetime(2026, 3, 2, tzinfo=UTC), 0.0, None),
        ("0005", "v3", dt.datetime(2026, 3, 3, tzinfo=UTC), 0.1, "p3"),
        ("0010", "v1", dt.datetime(2026, 3, 1, tzinfo=UTC), 0.0, None),
    ]
    return spark.createDataFrame(rows, "target_id string, version string, trained_at timestamp, accuracy double, model_path string")


def test_passes_of_a_fit_carry_no_slot_names_and_no_earlier_steps(spark, monkeypatch):
    rows = spark.createDataFrame([(f"{i % 3}", [float(i % 7)] * 15, i % 4) for i in range(60)], "target_id string, features array<double>, label int")
    fitted, fit = [], fitting.LogisticRegression.fit
    monkeypatch.setattr(fitting.LogisticRegression, "fit", lambda self, data: fitted.append(data) or fit(self, data))
    assert fitting.fit_together(rows, ["target_id"], max_iter=2).count() == 3 * fitting.N_CLASSES
    assert fitted[0].schema["vector"].metadata == {}
    assert "UDF" not in fitted[0]._jdf.queryExecution().toString()


def test_accept_models_replay(spark):
    got = {(r["target_id"], r["version"]): (r["accepted"], r["previous_current"], r["current_after"]) for r in M.accept_models(_versions(spark)).collect()}
    assert got[("0005", "v1")] == (True, None, "v1")
    assert got[("0005", "v2")] == (False, "v1", "v1")
    assert got[("0005", "v3")] == (True, "v1", "v3")
    assert got[("0010", "v1")] == (False, None, None)


def test_current_model_needs_complete_weights(spark):
    full = [("0005", "v1", c, [0.0] * 15) for c in range(11)]
    broken = [("0005", "v3", c, [0.0] * 15) for c in range(10)] + [("0005", "v3", 10, [0.0] * 14)]
    weights = spark.createDataFrame(full + full[:2] + broken, "target_id string, version string, speed_class int, weights array<double>")
    current = {r["target_id"]: r["version"] for r in M.current_models(_versions(spark), weights).collect()}
    assert current == {"0005": "v1"}
    integrity = {r["version"]: r for r in M.weight_integrity(_versions(spark), weights).collect()}
    assert integrity["v1"]["duplicate_rows"] == 2 and integrity["v1"]["usable"]
    assert integrity["v3"]["bad_length"] == 1 and not integrity["v3"]["usable"]


def test_retrained_models_are_saved_and_served(spark, sf_small):
    run_time = Q.RUN_TIME
    before = {r.request_id: r for r in Q.forecast_congestion(spark, sf_small).collect()}
    after = {r.request_id: r for r in Q.retrain_and_forecast(spark, sf_small, targets=["0005"]).collect()}
    version = run_time.strftime("%Y%m%d%H%M%S")
    assert before.keys() == after.keys()
    assert {r.target_id for r in after.values() if r.version == version} <= {"0005"}
    assert all(after[i] == row for i, row in before.items() if row.target_id != "0005")


def test_weights_keep_targets_that_differ_in_padding_apart(spark, scratch):
    # Invented examples: each target always sees one class.
    rows = [(target, dt.datetime(2026, 3, 9, 1, i % 60, i // 60), [float(10 * label)] * 15, label) for target, label in (("5", 2), ("0005", 7)) for i in range(60)]
    examples = spark.createDataFrame(rows, "target_id string, anchor_ts timestamp, features array<double>, label int")
    metrics = Tr.train_and_evaluate(spark, examples, scratch, "v1", dt.datetime(2026, 3, 9))
    assert {r.target_id for r in metrics.collect()} == {"5", "0005"}
    assert {(r.target_id, r.version) for r in Tr.read_weights(spark, scratch).collect()} == {("5", "v1"), ("0005", "v1")}


def _one_class_each(spark, labels):
    """Made-up examples in which each target always sees one class."""
    rows = [(target, dt.datetime(2026, 3, 9, 1, i % 60, i // 60), [float(10 * label + i % 3)] * 15, label) for target, label in labels.items() for i in range(60)]
    return spark.createDataFrame(rows, "target_id string, anchor_ts timestamp, features array<double>, label int")


def test_training_again_replaces_the_version(spark, scratch):
    at = dt.datetime(2026, 3, 9)
    Tr.train_and_evaluate(spark, _one_class_each(spark, {"0005": 2, "0010": 3}), scratch, "v1", at)
    Tr.train_and_evaluate(spark, _one_class_each(spark, {"0005": 7}), scratch, "v1", at)
    assert [r.target_id for r in Tr.read_metrics(spark, scratch).collect()] == ["0005"]
    registry, weights = Tr.read_registry(spark, scratch), Tr.read_weights(spark, scratch)
    assert {r.target_id for r in M.current_models(registry, weights).collect()} == {"0005", "0010"}
    asked = spark.createDataFrame([("0005", [70.0] * 15), ("0010", [30.0] * 15)], "target_id string, features array<double>")
    assert {r.target_id: r.prediction for r in M.score(asked, M.serving_models(registry, weights)).collect()} == {"0005": 7, "0010": 3}


def test_single_fits_load_back_and_predict_the_same(spark, scratch):
    from pyspark.ml.classification import LogisticRegressionModel
    from pyspark.ml.functions import array_to_vector

    x, y = _learnable(80)
    rows = [(target, v.tolist(), int(c)) for target in ("0005", "a/b c") for v, c in zip(x, y)]
    table = spark.createDataFrame(rows, "target_id string, features array<double>, label int")
    table.write.partitionBy("target_id").parquet(f"{scratch}/rows")
    weights = fitting.fit_apart(spark, f"{scratch}/rows", ["0005", "a/b c"], f"{scratch}/models")
    scored = M.score(table, M.weight_matrices(weights, ["target_id"]))
    for target in ("0005", "a/b c"):
        model = LogisticRegressionModel.load(fitting.model_path(f"{scratch}/models", target))
        own = model.transform(scored.where(F.col("target_id") == target).select("prediction", array_to_vector("features").alias("vector")).withColumnRenamed("prediction", "ours"))
        assert own.where("ours != prediction").count() == 0 and own.count() == 80


def test_single_models_are_read_back_in_one_step(spark, scratch, monkeypatch):
    from pyspark.ml.classification import LogisticRegressionModel

    targets = ["0005", "５", "50%25 c"]
    rows = [(target, [float(i + k)] * 15, i % 2) for k, target in enumerate(targets) for i in range(6)]
    spark.createDataFrame(rows, "target_id string, features array<double>, label int").write.partitionBy("target_id").parquet(f"{scratch}/rows")
    load = LogisticRegressionModel.load
    monkeypatch.setattr(LogisticRegressionModel, "load", None)  # a step for each model
    weights = fitting.fit_apart(spark, f"{scratch}/rows", targets, f"{scratch}/models").orderBy("speed_class").collect()
    for target in targets:
        saved = load(fitting.model_path(f"{scratch}/models", target)).coefficientMatrix.toArray()
        assert np.array_equal(saved, [row.weights for row in weights if row.target_id == target])


def test_single_and_joint_fits_of_the_training_job(spark, sf_mid):
    found = Q.train_speed_models_spark_ml(spark, sf_mid).collect()
    assert {r.target_id for r in found} == {r.target_id for r in Q.trainable_targets(spark, sf_mid).where("trainable").collect()}
    for r in found:
        assert max(r.log_loss, r.ref_log_loss) <= math.log(11) + 1e-9
        assert abs(r.accuracy - r.ref_accuracy) <= 1 - r.same_predictions + 1e-9 and r.published == (r.accuracy > 0)
