"""Forecasting jobs: lag feature, splits, three per-station regressors and their RMSE."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramair.operators import backtest, forecast, models
from tramair.plans.stages import SensorStages, test_rows, train_rows
from tramair.sources.tables import read_table
from tramair.operators.catalog import parse_catalog_numbers, prepare_catalog, standardize_features

FEATURES = forecast.FEATURES
OUT = ("file_id", "line_no", "station", "label", "prediction")

# Forest settings: 50 trees, depth 5, 32 bins, one third of the features per split.
FOREST_TREES = 50
TREE_DEPTH = 5
TREE_BINS = 32
TREE_SEED = 42


def lag_feature(spark: SparkSession, data_dir: str, readings_dir: str | None = None) -> DataFrame:
    """Complete readings with the previous complete reading's index of the same station."""
    st = SensorStages(spark, data_dir, "lag_feature", readings_dir=readings_dir)
    return forecast.lag_feature(st.complete)


def forecast_features(spark: SparkSession, data_dir: str, readings_dir: str | None = None) -> DataFrame:
    """Hour, month, weekday and previous index as features; the index as label."""
    return SensorStages(spark, data_dir, "forecast_features", readings_dir=readings_dir).features.drop("split")


def train_test_split(spark: SparkSession, data_dir: str, readings_dir: str | None = None) -> DataFrame:
    """Reproducible 80/20 split of the forecasting rows by an MD5 of the row key."""
    return SensorStages(spark, data_dir, "train_test_split", readings_dir=readings_dir).features.select(
        "file_id", "line_no", "station", "split"
    )


def train_test_split_random(spark: SparkSession, data_dir: str, readings_dir: str | None = None) -> DataFrame:
    """Seeded random 80/20 split of the forecasting rows."""
    feats = SensorStages(spark, data_dir, "train_test_split_random", readings_dir=readings_dir).features.drop("split")
    return forecast.random_split(feats, seed=41).select("file_id", "line_no", "station", "split")


def _linear(st: SensorStages, coefficients: DataFrame) -> DataFrame:
    return models.predict_linear(test_rows(st.features), coefficients, FEATURES).select(*OUT)


def _fit_tree(rows: DataFrame) -> models.TreeModel:
    return models.fit_trees(rows, FEATURES, max_depth=TREE_DEPTH, max_bins=TREE_BINS, seed=TREE_SEED)


def _fit_forest(rows: DataFrame) -> models.TreeModel:
    return models.fit_trees(rows, FEATURES, n_trees=FOREST_TREES, max_depth=TREE_DEPTH, max_bins=TREE_BINS,
                            features_per_node=-(-len(FEATURES) // 3), bootstrap=True, seed=TREE_SEED)


def _predicted(st: SensorStages, model: models.TreeModel) -> DataFrame:
    """The model's predictions for the test rows."""
    return models.predict_trees(test_rows(st.features).select(*OUT[:-1], *FEATURES), model, FEATURES).select(*OUT)


def forecast_linear(spark: SparkSession, data_dir: str, readings_dir: str | None = None) -> DataFrame:
    """Per-station ordinary least squares predictions for the test rows."""
    st = SensorStages(spark, data_dir, "forecast_linear", readings_dir=readings_dir)
    return _linear(st, models.fit_linear(train_rows(st.features), FEATURES))


def forecast_tree(spark: SparkSession, data_dir: str, readings_dir: str | None = None) -> DataFrame:
    """Per-station regression tree predictions for the test rows."""
    st = SensorStages(spark, data_dir, "forecast_tree", readings_dir=readings_dir)
    return _predicted(st, _fit_tree(train_rows(st.features)))


def forecast_forest(spark: SparkSession, data_dir: str, readings_dir: str | None = None) -> DataFrame:
    """Per-station 50-tree random forest predictions for the test rows."""
    st = SensorStages(spark, data_dir, "forecast_forest", readings_dir=readings_dir)
    return _predicted(st, _fit_forest(train_rows(st.features)))


def model_rmse(spark: SparkSession, data_dir: str, readings_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Test RMSE of the linear model, the tree and the forest per station.

    Stations with no complete rows, or without both train and test rows, get
    no row.  ``out_dir``, a new folder, receives the tables ``model_rmse`` and
    ``skipped_stations`` and the fitted models under ``models``; unnamed, it is one below the shared folder.
    """
    st = SensorStages(spark, data_dir, "model_rmse", readings_dir=readings_dir)
    return evaluate_models(st, out_dir or f"{st.run_dir}/results")


def evaluate_models(st: SensorStages, out_dir: str) -> DataFrame:
    """Fit the three models, save them and their results in the new folder ``out_dir``, and return their test RMSE."""
    feats = st.features
    counts = feats.groupBy("station").agg(
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "test").alias("n_test"),
    )
    tree, forest = _fit_tree(train_rows(feats)), _fit_forest(train_rows(feats))
    linear = models.fit_linear(train_rows(feats), FEATURES)
    linear.write.parquet(f"{out_dir}/models/linear")
    tree.save(f"{out_dir}/models/tree")
    forest.save(f"{out_dir}/models/forest")
    parts = [
        forecast.rmse_by_station(_linear(st, linear), "linear"),
        forecast.rmse_by_station(_predicted(st, tree), "tree"),
        forecast.rmse_by_station(_predicted(st, forest), "forest"),
    ]
    rmse = counts.where((F.col("n_train") > 0) & (F.col("n_test") > 0)).join(parts[0].unionByName(parts[1]).unionByName(parts[2]), "station")
    _skipped(st).write.parquet(f"{out_dir}/skipped_stations")
    rmse.select("station", "model", "n_train", "n_test", "rmse").write.parquet(f"{out_dir}/model_rmse")
    return st.spark.read.parquet(f"{out_dir}/model_rmse")


def forecast_backtest(spark: SparkSession, data_dir: str, readings_dir: str | None = None) -> DataFrame:
    """How well the models forecast each quarter of a station from its earlier readings, next to repeating the previous index."""
    st = SensorStages(spark, data_dir, "forecast_backtest", readings_dir=readings_dir)
    feats = st.keep(backtest.fold_features(st.readings, st.sets), "fold_features")
    train, test = train_rows(feats), test_rows(feats)
    return backtest.fold_errors(feats, {
        "previous": test.withColumn("prediction", F.col("previous_index")),
        "linear": models.predict_linear(test, models.fit_linear(train, FEATURES), FEATURES),
        "tree": models.predict_trees(test, _fit_tree(train), FEATURES),
        "forest": models.predict_trees(test, _fit_forest(train), FEATURES),
    })


def forecast_next_day(spark: SparkSession, data_dir: str, readings_dir: str | None = None) -> DataFrame:
    """The index of the 24 hours after each station's last complete reading, from three models fitted on its whole history."""
    feats = SensorStages(spark, data_dir, "forecast_next_day", readings_dir=readings_dir).features
    newest = F.max(F.struct("ts", "file_id", "line_no", "label"))
    last = feats.groupBy("station").agg(newest.alias("last")).select("station", "last.ts", "last.label")
    return models.forecast_ahead(last, models.fit_linear(feats, FEATURES), {"tree": _fit_tree(feats), "forest": _fit_forest(feats)})


def _skipped(st: SensorStages) -> DataFrame:
    complete = st.complete.groupBy("station").agg(F.count(F.lit(1)).alias("n_complete"))
    counts = st.features.groupBy("station").agg(
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "test").alias("n_test"),
    )
    reason = (
        F.when(F.col("n_complete").isNull(), F.lit("no_complete_rows"))
        .when(F.col("n_train").isNull(), F.lit("no_previous_reading"))
        .when(F.col("n_train") == 0, F.lit("no_train_rows"))
        .when(F.col("n_test") == 0, F.lit("no_test_rows"))
    )
    stations = st.sets.select("station").distinct()
    return (
        stations.join(complete, "station", "left").join(counts, "station", "left")
        .select("station", reason.alias("reason")).where(F.col("reason").isNotNull())
    )


def skipped_stations(spark: SparkSession, data_dir: str, readings_dir: str | None = None) -> DataFrame:
    """Monitored stations that get no model, with the first step at which they drop out.

    ``no_complete_rows``; ``no_previous_reading`` for a single complete row,
    which has no lag; ``no_train_rows`` and ``no_test_rows``.
    """
    return _skipped(SensorStages(spark, data_dir, "skipped_stations", readings_dir=readings_dir))


def prediction_sample(spark: SparkSession, data_dir: str, readings_dir: str | None = None, forest_dir: str | None = None) -> DataFrame:
    """The 20 earliest forest test predictions per station, with hour and label.

    ``forest_dir`` names a forest that ``model_rmse`` saved, which is used instead of fitting one.
    """
    st = SensorStages(spark, data_dir, "prediction_sample", readings_dir=readings_dir)
    return sample_predictions(st, _fit_forest(train_rows(st.features)) if forest_dir is None else models.TreeModel.load(spark, forest_dir))


def sample_predictions(st: SensorStages, forest: models.TreeModel) -> DataFrame:
    """The forest's predictions for the 20 earliest test rows per station."""
    shown = forecast.earliest_rows(test_rows(st.features))
    return models.predict_trees(shown, forest, FEATURES).select("file_id", "line_no", "station", "hour", "label", "prediction")


def row_counts(spark: SparkSession, data_dir: str, readings_dir: str | None = None) -> DataFrame:
    """The headline counts: catalogue rows, clustering rows, complete, train and test rows."""
    st = SensorStages(spark, data_dir, "row_counts", readings_dir=readings_dir)
    catalog = read_table(spark, data_dir, "station_catalog")
    clustering = standardize_features(parse_catalog_numbers(prepare_catalog(catalog)))
    feats = st.features
    split_counts = feats.agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
    )
    metric = lambda name, df: df.select(F.lit(name).alias("metric"), F.col("value").cast("bigint"))
    return (
        metric("catalog_distinct_rows", catalog.distinct().agg(F.count(F.lit(1)).alias("value")))
        .unionByName(metric("clustering_rows", clustering.agg(F.count(F.lit(1)).alias("value"))))
        .unionByName(metric("complete_rows", st.complete.agg(F.count(F.lit(1)).alias("value"))))
        .unionByName(metric("train_rows", split_counts.select(F.col("train_rows").alias("value"))))
        .unionByName(metric("test_rows", split_counts.select(F.col("test_rows").alias("value"))))
    )
