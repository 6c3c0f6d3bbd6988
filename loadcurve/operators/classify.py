"""Relearning residence types with a logistic regression and a neural network.

Labels come from two-cluster segmentation. Classes are balanced and split
with exact per-class counts by ranking hash draws within each class (the
distributed ranking never sends a whole class to one task). The models are
MLlib's: L2 logistic regression and a multilayer perceptron.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.functions.hashing import uniform
from loadcurve.functions.ranking import rank_rows
from loadcurve.operators.features import FEATURES
from loadcurve.operators.segment import Z_FEATURES, TooFewMeters

MIN_PER_CLASS = 4
DEFAULT_TEST_SIZE = 0.3
DEFAULT_SEED = 42
LOGISTIC_C = 1.0
HIDDEN_LAYERS = (64, 32)
MAX_ITER = 500
MODELS = ("logistic", "mlp")
CLASS_NAMES = {0: "primary", 1: "secondary"}


def class_counts(labelled: DataFrame) -> dict[int, int]:
    """Meters per label (0 and 1), an absent class counting 0."""
    counts = {0: 0, 1: 0}
    for row in labelled.groupBy("label").count().collect():
        counts[int(row["label"])] = int(row["count"])
    return counts


def balance_classes(
    labelled: DataFrame, seed: int = DEFAULT_SEED, min_per_class: int = MIN_PER_CLASS
) -> DataFrame:
    """Exactly n meters of each class, n the smaller class's size.

    Raises TooFewMeters when n is below ``min_per_class``.
    """
    counts = class_counts(labelled)
    n = min(counts.values())
    if n < min_per_class:
        raise TooFewMeters(
            f"too few meters per class to classify: {counts}, need {min_per_class} of each"
        )
    drawn = labelled.select("meter_id", "label").withColumn("_u", uniform(seed, "balance", "meter_id"))
    ranked = rank_rows(drawn, ["_u", "meter_id"], by=["label"], name="_r")
    return ranked.filter(F.col("_r") <= n).select("meter_id", F.col("label").cast("int"))


def split_quotas(counts: dict[int, int], test_size: float) -> dict[int, int]:
    """Test meters per class: ceil(share * m) shared by largest remainder, ties to 0."""
    m = sum(counts.values())
    total = math.ceil(round(test_size * m, 9))
    exact = {c: total * n / m for c, n in counts.items()} if m else {c: 0 for c in counts}
    quota = {c: math.floor(round(v, 9)) for c, v in exact.items()}
    left = total - sum(quota.values())
    order = sorted(counts, key=lambda c: (-(exact[c] - quota[c]), c))
    for c in order[:left]:
        quota[c] += 1
    return quota


def stratified_split(
    balanced: DataFrame, test_size: float = DEFAULT_TEST_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Mark ceil(test_size * m) meters as test, in class proportion, drawn by hash."""
    quota = split_quotas(class_counts(balanced), test_size)
    drawn = balanced.withColumn("_u", uniform(seed, "split", "meter_id"))
    ranked = rank_rows(drawn, ["_u", "meter_id"], by=["label"], name="_r")
    limit = F.when(F.col("label") == 0, F.lit(quota[0])).otherwise(F.lit(quota[1]))
    return ranked.select("meter_id", "label", (F.col("_r") <= limit).alias("is_test"))


def _vectors(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(Z_FEATURES), outputCol="features").transform(df)


def train_logistic(train: DataFrame, c: float = LOGISTIC_C, n_train: int | None = None):
    """L2 logistic regression minimising ½|w|² + C·Σ log-loss, intercept free.

    MLlib minimises mean log-loss + regParam/2·|w|², the same problem with
    regParam = 1 / (C·n) on unstandardised inputs.
    """
    n = n_train if n_train is not None else train.count()
    model = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        regParam=1.0 / (c * n),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=2 * MAX_ITER,
        tol=1e-10,
    )
    return model.fit(_vectors(train).withColumn("label", F.col("label").cast("double")))


def train_mlp(train: DataFrame, seed: int = DEFAULT_SEED, hidden=HIDDEN_LAYERS):
    """A perceptron with the given hidden layers and two outputs."""
    model = MultilayerPerceptronClassifier(
        featuresCol="features",
        labelCol="label",
        layers=[len(Z_FEATURES), *hidden, 2],
        maxIter=MAX_ITER,
        seed=seed,
    )
    return model.fit(_vectors(train).withColumn("label", F.col("label").cast("double")))


def logistic_terms(spark: SparkSession, model) -> DataFrame:
    """One row per term: the intercept, then each feature's coefficient."""
    rows = [("intercept", float(model.intercept))]
    rows += [(f, float(w)) for f, w in zip(FEATURES, model.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, coefficient double")


def predict(models: dict, points: DataFrame) -> DataFrame:
    """Each model's probability of secondary and class for every point."""
    vectors = _vectors(points)
    out = None
    for name, model in models.items():
        scored = model.transform(vectors).select(
            F.lit(name).alias("model"),
            "meter_id",
            vector_to_array("probability")[1].alias("p_secondary"),
        )
        out = scored if out is None else out.unionByName(scored)
    return out.withColumn(
        "prediction", F.when(F.col("p_secondary") > 0.5, F.lit(1)).otherwise(F.lit(0))
    )


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Four rows per model: counts of (actual, predicted), zeros included."""
    counts = predictions.groupBy("model", F.col("label").alias("actual"), F.col("prediction").alias("predicted")).agg(
        F.count(F.lit(1)).alias("n")
    )
    pairs = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted")) for a in (0, 1) for p in (0, 1)])
    grid = predictions.select("model").distinct().select("model", F.inline(pairs))
    return grid.join(counts, ["model", "actual", "predicted"], "left").select(
        "model",
        F.col("actual").cast("int"),
        F.col("predicted").cast("int"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def _div(a, b):
    return F.when(b > 0, a / b).otherwise(F.lit(0.0))


def classification_report(confusion: DataFrame) -> DataFrame:
    """Per model: precision, recall, F1 and support per class, accuracy, averages."""

    def cell(a, p):
        return F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("n")).otherwise(0))

    wide = confusion.groupBy("model").agg(
        cell(0, 0).alias("c00"), cell(0, 1).alias("c01"), cell(1, 0).alias("c10"), cell(1, 1).alias("c11")
    )
    c00, c01, c10, c11 = (F.col(x).cast("double") for x in ("c00", "c01", "c10", "c11"))
    total = c00 + c01 + c10 + c11
    stats = {}
    for label, tp, pred, actual in ((0, c00, c00 + c10, c00 + c01), (1, c11, c11 + c01, c11 + c10)):
        p = _div(tp, pred)
        r = _div(tp, actual)
        stats[label] = (p, r, _div(2 * p * r, p + r), actual)
    rows = []
    for label, (p, r, f1, sup) in stats.items():
        rows.append(wide.select("model", F.lit(CLASS_NAMES[label]).alias("row"), p.alias("precision"), r.alias("recall"), f1.alias("f1"), sup.cast("long").alias("support")))
    rows.append(
        wide.select(
            "model",
            F.lit("accuracy").alias("row"),
            F.lit(None).cast("double").alias("precision"),
            F.lit(None).cast("double").alias("recall"),
            _div(c00 + c11, total).alias("f1"),
            total.cast("long").alias("support"),
        )
    )
    (p0, r0, f0, s0), (p1, r1, f1_, s1) = stats[0], stats[1]
    rows.append(
        wide.select("model", F.lit("macro avg").alias("row"), ((p0 + p1) / 2).alias("precision"), ((r0 + r1) / 2).alias("recall"), ((f0 + f1_) / 2).alias("f1"), total.cast("long").alias("support"))
    )
    rows.append(
        wide.select(
            "model",
            F.lit("weighted avg").alias("row"),
            _div(p0 * s0 + p1 * s1, total).alias("precision"),
            _div(r0 * s0 + r1 * s1, total).alias("recall"),
            _div(f0 * s0 + f1_ * s1, total).alias("f1"),
            total.cast("long").alias("support"),
        )
    )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def importances(models: dict) -> list[tuple[str, str, float, int]]:
    """(model, feature, importance, rank) with rank 1 the least important.

    Logistic: |coefficient|. Perceptron: the Euclidean norm of the weights
    leaving each input in the first layer (stored input-major).
    """
    rows = []
    for name, model in models.items():
        if name == "logistic":
            imp = np.abs(model.coefficients.toArray())
        else:
            n_in, n_hidden = len(FEATURES), model.getLayers()[1]
            first = model.weights.toArray()[: n_in * n_hidden].reshape(n_in, n_hidden)
            imp = np.linalg.norm(first, axis=1)
        order = sorted(range(len(FEATURES)), key=lambda i: (imp[i], i))
        for rank, i in enumerate(order, start=1):
            rows.append((name, FEATURES[i], float(imp[i]), rank))
    return rows


def declared_types(labels: DataFrame) -> DataFrame:
    """meter_id and whether its household last declared it a secondary residence.

    Declarations with another code than RS or RP are ignored; of several made at
    the same time, the one with the largest key counts.
    """
    code = F.upper(F.trim("residence_type"))
    return (
        labels.withColumn("_code", code)
        .filter(F.col("_code").isin("RS", "RP"))
        .groupBy("meter_id")
        .agg(F.max_by("_code", F.struct("declared_at", "label_id")).alias("_code"))
        .select("meter_id", (F.col("_code") == "RS").alias("secondary"))
    )


def score_against_declared(guesses: DataFrame, declared: DataFrame) -> DataFrame:
    """Counts and scores per source of ``guesses`` (source, meter_id, label; 1 is secondary).

    Only meters with a declared type count. A ratio of zero to zero is zero.
    """
    truth, guess = F.col("secondary"), F.col("label") == 1
    ratio = lambda a, b: F.when(b == 0, F.lit(0.0)).otherwise(a / b)
    tp, fp, fn, tn, n = (F.col(c) for c in ("tp", "fp", "fn", "tn", "n_scored"))
    return (
        guesses.join(declared, "meter_id", "left")
        .groupBy("source")
        .agg(
            F.count("secondary").alias("n_scored"),
            F.count_if(truth & guess).alias("tp"),
            F.count_if(~truth & guess).alias("fp"),
            F.count_if(truth & ~guess).alias("fn"),
            F.count_if(~truth & ~guess).alias("tn"),
        )
        .withColumn("accuracy", ratio(tp + tn, n))
        .withColumn("precision", ratio(tp, tp + fp))
        .withColumn("recall", ratio(tp, tp + fn))
        .withColumn("f1", ratio(2 * tp, 2 * tp + fp + fn))
    )
