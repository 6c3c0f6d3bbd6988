"""Classification queries and the classify_residences job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel, MultilayerPerceptronClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcurve.functions.scores import CLASSIFIER_ROWS_PER_PARTITION, sized_for_fit
from loadcurve.operators import classify as cl
from loadcurve.operators.features import meter_features
from loadcurve.operators.segment import apply_scaling, scaling
from loadcurve.plans.inputs import readings
from loadcurve.plans.segmentation import features_and_points, points_of, typed_meters
from loadcurve.plans.storage import IncrementalTable, new_attempt, output_folder, write_table
from loadcurve.sources.tables import read_table


@dataclass
class Prepared:
    features: DataFrame
    typed: DataFrame
    split: DataFrame
    scaling: DataFrame
    points: DataFrame


def prepare(
    spark: SparkSession,
    data_dir: str,
    test_size: float = cl.DEFAULT_TEST_SIZE,
    seed: int = cl.DEFAULT_SEED,
) -> Prepared:
    """Labels, balanced classes, split and scaling of the readings in ``data_dir``."""
    return prepare_from(readings(spark, data_dir), test_size, seed)


def prepare_from(
    rd: DataFrame,
    test_size: float = cl.DEFAULT_TEST_SIZE,
    seed: int = cl.DEFAULT_SEED,
    feats: DataFrame | None = None,
) -> Prepared:
    """Two-cluster labels, balanced classes, the split and the balanced-set scaling.

    Balancing always uses seed 42; ``seed`` moves only the split.
    """
    feats, points = points_of(rd, feats)
    return prepare_typed(feats, typed_meters(feats, points, 2).checkpoint(), test_size, seed)


def prepare_typed(
    feats: DataFrame, typed: DataFrame, test_size: float = cl.DEFAULT_TEST_SIZE, seed: int = cl.DEFAULT_SEED
) -> Prepared:
    """As ``prepare_from``, from features and residence types that are already known."""
    balanced = cl.balance_classes(typed.select("meter_id", "label"), seed=cl.DEFAULT_SEED)
    split = cl.stratified_split(balanced, test_size, seed).checkpoint()
    stats = scaling(feats.join(split.select("meter_id"), "meter_id", "left_semi")).checkpoint()
    bal_points = apply_scaling(
        feats.join(split, "meter_id"), stats, keep=("meter_id", "label", "is_test")
    )
    return Prepared(feats, typed, split, stats, bal_points)


def fit_models(prep: Prepared, seed: int = cl.DEFAULT_SEED) -> dict:
    """The logistic regression and the perceptron, fitted on training meters."""
    train = prep.points.filter(~F.col("is_test"))
    n_train = train.count()
    train = sized_for_fit(train, n_train, CLASSIFIER_ROWS_PER_PARTITION).cache()
    models = {"logistic": cl.train_logistic(train, n_train=n_train), "mlp": cl.train_mlp(train, seed)}
    train.unpersist()
    return models


def balance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal numbers of primary and secondary meters."""
    feats, points = features_and_points(spark, data_dir)
    typed = typed_meters(feats, points, 2)
    return cl.balance_classes(typed.select("meter_id", "label"))


def stratified_split(spark: SparkSession, data_dir: str, test_size: float = cl.DEFAULT_TEST_SIZE, seed: int = cl.DEFAULT_SEED) -> DataFrame:
    """Held-out test meters in class proportion."""
    return prepare(spark, data_dir, test_size, seed).split


def _training_meters(prep: Prepared) -> tuple[DataFrame, int]:
    train = prep.points.filter(~F.col("is_test"))
    n_train = train.count()
    return sized_for_fit(train, n_train, CLASSIFIER_ROWS_PER_PARTITION), n_train


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the logistic regression."""
    train, n_train = _training_meters(prepare(spark, data_dir))
    return cl.logistic_terms(spark, cl.train_logistic(train, n_train=n_train))


def mlp_weights(spark: SparkSession, model) -> DataFrame:
    """Every weight and bias of a fitted perceptron, by layer and unit."""
    layers = list(model.getLayers())
    flat = model.weights.toArray()
    rows, offset = [], 0
    for layer, (n_in, n_out) in enumerate(zip(layers[:-1], layers[1:]), start=1):
        block = flat[offset : offset + n_in * n_out].reshape(n_in, n_out)
        offset += n_in * n_out
        rows += [(layer, i, o, float(block[i, o])) for i in range(n_in) for o in range(n_out)]
        rows += [(layer, None, o, float(flat[offset + o])) for o in range(n_out)]
        offset += n_out
    return spark.createDataFrame(rows, "layer int, from_unit int, to_unit int, weight double")


def train_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of the 64-32 perceptron (bias rows have no input unit)."""
    train, _ = _training_meters(prepare(spark, data_dir))
    return mlp_weights(spark, cl.train_mlp(train))


def scored_meters(spark: SparkSession, prep: Prepared, models: dict) -> DataFrame:
    """Every eligible meter scored by each model with the stored scaling."""
    pts = apply_scaling(prep.features, prep.scaling)
    scored = cl.predict(models, pts)
    flags = prep.split.select("meter_id", F.col("is_test").alias("in_test"))
    out = scored.join(prep.typed.select("meter_id", "label"), "meter_id").join(flags, "meter_id", "left")
    return out.select(
        "model",
        "meter_id",
        F.col("label").cast("int"),
        F.col("prediction").cast("int"),
        "p_secondary",
        F.coalesce(F.col("in_test"), F.lit(False)).alias("in_test"),
    )


def held_out(predictions: DataFrame) -> DataFrame:
    return predictions.filter(F.col("in_test")).select("model", "meter_id", "label", "prediction")


def build_classification(
    rd: DataFrame,
    out_dir: str,
    test_size: float = cl.DEFAULT_TEST_SIZE,
    seed: int = cl.DEFAULT_SEED,
    models_dir: str | None = None,
    feats: DataFrame | None = None,
) -> dict[str, int]:
    """Fit both models and write predictions, scores and importances.

    The models and their scaling go to ``models_dir``, by default a folder of ``out_dir``.
    """
    models_dir = models_dir or f"{out_dir}/models"
    spark = rd.sparkSession
    prep = prepare_from(rd, test_size, seed, feats)
    models = fit_models(prep, seed)
    write_table(prep.scaling, f"{models_dir}/scaling")
    write_table(prep.split, f"{out_dir}/stratified_split")
    for name, model in models.items():
        model.write().save(f"{models_dir}/{name}")
    predictions = write_table(scored_meters(spark, prep, models), f"{out_dir}/predict_residence")
    test = write_table(held_out(predictions), f"{out_dir}/classify_residences")
    confusion = write_table(cl.confusion_matrix(test), f"{out_dir}/confusion_matrix")
    tables = {
        "classification_report": cl.classification_report(confusion),
        "feature_importance": spark.createDataFrame(
            cl.importances(models), "model string, feature string, importance double, rank int"
        ),
        "train_logistic": cl.logistic_terms(spark, models["logistic"]),
    }
    counts = {"predict_residence": predictions.count(), "classify_residences": test.count(), "confusion_matrix": confusion.count()}
    for name, df in tables.items():
        counts[name] = write_table(df, f"{out_dir}/{name}").count()
    return counts


def _job_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    out_dir = output_folder(spark, "classify")
    build_classification(readings(spark, data_dir), out_dir)
    return spark.read.parquet(f"{out_dir}/{table}")


def classify_residences(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The classification job; returns held-out predictions of both models.

    Without an output folder its tables are scratch, but the models are kept
    beside the log of stored models, since later runs score with them.
    """
    models_dir = f"{out_dir}/models" if out_dir else f"{_model_log(spark, None).root}/fitted/{new_attempt()}"
    out_dir = out_dir or output_folder(spark, "classify")
    build_classification(readings(spark, data_dir), out_dir, models_dir=models_dir)
    remember_models(spark, models_dir)
    return spark.read.parquet(f"{out_dir}/classify_residences")


def _model_log(spark: SparkSession, root: str | None) -> IncrementalTable:
    """Where the stored models lie, newest last; by default in the session's table warehouse."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return IncrementalTable(spark, root or f"{warehouse}/_loadcurve_models")


def remember_models(spark: SparkSession, path: str, root: str | None = None) -> None:
    """Make the models and scaling under ``path`` the ones later runs score with."""
    log, attempt = _model_log(spark, root), new_attempt()
    version = log.next_version()
    log.write("models", version, attempt, spark.createDataFrame([(path,)], "path string"))
    log.commit(version, attempt)


def stored_models_path(spark: SparkSession, root: str | None = None) -> str | None:
    """Folder of the models stored last, or None."""
    log = _model_log(spark, root)
    last = log.next_version() - 1
    return log.read_version("models", last, "path string").first().path if last >= 0 else None


def score_with_models(rd: DataFrame, path: str) -> DataFrame:
    """Score the eligible meters of readings ``rd`` with the models and scaling under ``path``."""
    models = {
        "logistic": LogisticRegressionModel.load(f"{path}/logistic"),
        "mlp": MultilayerPerceptronClassificationModel.load(f"{path}/mlp"),
    }
    points = apply_scaling(meter_features(rd), rd.sparkSession.read.parquet(f"{path}/scaling"))
    return cl.predict(models, points).select("model", "meter_id", "prediction", "p_secondary")


def score_stored_models(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score current meters with the classifiers stored last; fits them only where none are stored."""
    if stored_models_path(spark) is None:
        classify_residences(spark, data_dir)
    scores = score_with_models(readings(spark, data_dir), stored_models_path(spark))
    return write_table(scores, f"{out_dir or output_folder(spark, 'scores')}/score_stored_models")


def predict_residence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every eligible meter scored by both models."""
    return _job_table(spark, data_dir, "predict_residence")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out counts by actual and predicted class per model."""
    return _job_table(spark, data_dir, "confusion_matrix")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out precision, recall, F1 and support per model."""
    return _job_table(spark, data_dir, "classification_report")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, the features from least to most important."""
    return _job_table(spark, data_dir, "feature_importance")


def score_known_residences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters and both classifiers scored against the types that households declared.

    Where a type has too few meters for a classifier, only the clusters are scored.
    """
    feats, points = points_of(readings(spark, data_dir))
    typed = typed_meters(feats, points, 2).checkpoint()
    guesses = typed.select(F.lit("clusters").alias("source"), "meter_id", F.col("label").cast("int"))
    try:
        prep = prepare_typed(feats, typed)
    except cl.TooFewMeters:
        pass
    else:
        scored = scored_meters(spark, prep, fit_models(prep))
        guesses = guesses.unionByName(
            scored.select(F.col("model").alias("source"), "meter_id", F.col("prediction").alias("label"))
        )
    return cl.score_against_declared(guesses, cl.declared_types(read_table(spark, data_dir, "meter_labels")))
