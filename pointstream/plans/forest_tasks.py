"""Machine-log classifier: training at start-up and windowed scoring tasks.

Training validates the labelled table, shuffles it with a fixed seed, splits
it 80/20 by class and fits a 600-tree random forest, saved under a fingerprint
of the training data so every scoring job loads the same model once. Scoring
extracts 39 features from each log's JSON in the JVM and applies the forest to
batches of rows; a score depends on one row only, so the plan has no shuffle and
no state, and each valid row gives one result in its own window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointstream.functions.points import NS_PER_HOUR, floor_to, in_namespace, ns_to_date, ns_to_timestamp
from pointstream.operators import forest
from pointstream.operators.drift import distribution_distance
from pointstream.operators.profiling import ENTRY, EXIT, mark_time
from pointstream.operators.windows import periodic_window, tumbling_window
from pointstream.sinks.store import read_back, with_date, write_table
from pointstream.sources.machine_logs import extract_features
from pointstream.sources.tables import read_table, stream_table
from pointstream.sources.training import FEATURES
from pointstream.sources.training import read_training_table as validate_training
from pointstream.streaming.runner import write_batches
from pointstream.workspace import model_folder, new_run

NUM_TREES = 600
SEED = 20
TEST_SIZE = 0.2

_models: dict[tuple[str, str], object] = {}


def training_rows(spark: SparkSession, root: str) -> DataFrame:
    valid, _ = validate_training(read_table(spark, root, "training_logs"))
    return valid


def read_training_table(spark: SparkSession, root: str) -> DataFrame:
    """Valid training rows (row_id, 39 features in order, label); invalid rows quarantined."""
    run = new_run(spark, "read_training_table")
    valid, rejects = validate_training(read_table(spark, root, "training_logs"))
    write_table(rejects, run.quarantine("training"))
    return valid


def shuffle_rows(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Seeded permutation of the valid training rows: row_id and shuffle_pos 1..n."""
    return forest.shuffle_rows(training_rows(spark, root), "row_id", seed)


def stratified_split(spark: SparkSession, root: str, test_size: float = TEST_SIZE, seed: int = SEED) -> DataFrame:
    """Valid training rows split 80/20 into train and test with exact class quotas."""
    split = forest.stratified_split(training_rows(spark, root), "label", "row_id", test_size, seed)
    return split.select("row_id", "label", "split")


def _fingerprint(table: DataFrame) -> str:
    row = table.agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.xxhash64(*table.columns) % F.lit(1 << 40)).alias("h")).first()
    return f"{row['n']}_{row['h'] or 0}"


def saved_forest(spark: SparkSession, root: str, num_trees: int = NUM_TREES, seed: int = SEED):
    """The forest trained on the training part of ``training_logs``: loaded if saved, else fitted and saved."""
    table = read_table(spark, root, "training_logs")
    path = model_folder(spark, f"log_forest_t{num_trees}_s{seed}_{_fingerprint(table)}")
    key = (spark.sparkContext.applicationId, path)
    if key not in _models:
        split = forest.stratified_split(training_rows(spark, root), "label", "row_id", TEST_SIZE, seed)
        train = split.where(F.col("split") == "train")
        _models[key] = forest.load_or_train(spark, path, train, num_trees=num_trees, seed=seed)
    return _models[key]


def forest_training_job(spark: SparkSession, root: str) -> DataFrame:
    """Validate, shuffle, split, fit and save the forest; predict the held-out test rows."""
    read_training_table(spark, root)
    model = saved_forest(spark, root)
    split = forest.stratified_split(training_rows(spark, root), "label", "row_id", TEST_SIZE, SEED)
    test = split.where(F.col("split") == "test")
    return forest.score(test, model).select("row_id", "label", "prediction")


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall, F1 and support per class on the held-out test rows."""
    return forest.classification_report(forest_training_job(spark, root))


def extract_log_features(spark: SparkSession, root: str) -> DataFrame:
    """Valid machine logs: seq, asset id and the 39 features in model order."""
    logs = extract_features(read_table(spark, root, "machine_logs"))
    return logs.where(F.col("reason").isNull()).select("seq", "asset_id", "features")


def feature_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Machine logs that cannot be scored, with the first reason; quarantined with their value."""
    run = new_run(spark, "feature_rejects")
    logs = extract_features(read_table(spark, root, "machine_logs"))
    rejects = logs.where(F.col("reason").isNotNull()).select("seq", "value", "reason")
    return read_back(spark, write_table(rejects, run.quarantine("machine_logs")), rejects.schema).select("seq", "reason")


def _scoring_outputs(run, make_results, results_path: str, partition_by: list[str]):
    return {
        "results": (make_results, results_path, partition_by),
        "quarantine": (lambda b: b.where(F.col("reason").isNotNull()).select("seq", "time_ns", "host", "value", "reason"),
                       run.quarantine("machine_logs"), []),
    }


def forest_scoring_task(spark: SparkSession, root: str, period: str = "1 second") -> DataFrame:
    """Stream ts_data logs in one-second windows, score each valid row, store rfc_results."""
    run = new_run(spark, "forest_scoring_task")
    model = saved_forest(spark, root)
    logs = stream_table(spark, root, "machine_logs").where(in_namespace("datain", "autogen", "ts_data"))
    windowed = extract_features(tumbling_window(logs, period))

    def results(batch: DataFrame) -> DataFrame:
        scored = forest.score(batch.where(F.col("reason").isNull()), model)
        return with_date(scored.select("seq", "time_ns", F.lit("rfc_results").alias("measurement"), "host",
                                       "asset_id", "prediction", "window_start_ns"))

    table = run.table("datain", "autogen", "rfc_results")
    schemas = write_batches(windowed, _scoring_outputs(run, results, table, ["date"]), run.checkpoint("scoring"))
    return read_back(spark, table, schemas["results"]).select(
        "seq", "time_ns", "measurement", "host", "asset_id", "prediction")


def prediction_points(spark: SparkSession, root: str) -> DataFrame:
    """Stream ts_data logs, score each valid row and store it as a full point of rfc_results that any reader can use.

    The point has the log's time and host, its asset as tag ``assetId`` and one field, ``prediction``.
    """
    run = new_run(spark, "prediction_points")
    model = saved_forest(spark, root)
    logs = extract_features(stream_table(spark, root, "machine_logs").where(in_namespace("datain", "autogen", "ts_data")))

    def results(batch: DataFrame) -> DataFrame:
        points = forest.prediction_points(forest.score(batch.where(F.col("reason").isNull()), model))
        empty = {f"fields_{name}": F.create_map().cast(f"map<string,{kind}>") for name, kind in (("long", "bigint"), ("string", "string"), ("bool", "boolean"))}
        return with_date(points.withColumns({"db": F.lit("datain"), "rp": F.lit("autogen"), **empty}))

    table = run.table("datain", "autogen", "rfc_results")
    schemas = write_batches(logs, _scoring_outputs(run, results, table, ["date"]), run.checkpoint("scoring"))
    return read_back(spark, table, schemas["results"]).select(
        "seq", "db", "rp", "measurement", "time_ns", "tags", "fields_double", "fields_long", "fields_string", "fields_bool")


def forest_scoring_bus_task(spark: SparkSession, root: str, period: str = "3 seconds", every: str = "4 seconds",
                            topic: str = "sample_topic") -> DataFrame:
    """Score msgbus.autogen ts_data in 3-second windows every 4 seconds; publish {"prediction": p}."""
    run = new_run(spark, "forest_scoring_bus_task")
    model = saved_forest(spark, root)
    logs = stream_table(spark, root, "machine_logs").where(in_namespace("msgbus", "autogen", "ts_data"))
    windowed = extract_features(periodic_window(logs, period, every))

    def messages(batch: DataFrame) -> DataFrame:
        scored = forest.score(batch.where(F.col("reason").isNull()), model)
        value = F.to_json(F.struct(F.col("prediction").alias("prediction")))
        return scored.select("seq", F.lit(topic).alias("topic"), value.alias("value"))

    path = run.folder("messages")
    schemas = write_batches(windowed, _scoring_outputs(run, messages, path, []), run.checkpoint("scoring"))
    return read_back(spark, path, schemas["results"]).select("seq", "topic", "value")


def forest_scoring_profiled_task(spark: SparkSession, root: str, period: str = "1 second") -> DataFrame:
    """The default scoring task with wall-clock stamps before parsing and after prediction."""
    run = new_run(spark, "forest_scoring_profiled_task")
    model = saved_forest(spark, root)
    logs = stream_table(spark, root, "machine_logs").where(in_namespace("datain", "autogen", "ts_data"))
    windowed = tumbling_window(logs, period)

    def results(batch: DataFrame) -> DataFrame:
        entered = mark_time(batch, ENTRY)
        scored = forest.score(extract_features(entered).where(F.col("reason").isNull()), model)
        left = mark_time(scored.drop("features"), EXIT)
        return with_date(left.select("seq", "time_ns", F.lit("rfc_results").alias("measurement"), "host",
                                     "asset_id", "prediction", F.coalesce(F.col("ts"), F.lit(0.0)).alias("ts"),
                                     ENTRY, EXIT))

    def quarantine(batch: DataFrame) -> DataFrame:
        return extract_features(batch).where(F.col("reason").isNotNull()).select(
            "seq", "time_ns", "host", "value", "reason")

    table = run.table("datain", "autogen", "rfc_results")
    schemas = write_batches(windowed, {"results": (results, table, ["date"]),
                                       "quarantine": (quarantine, run.quarantine("machine_logs"), [])},
                            run.checkpoint("scoring"))
    return read_back(spark, table, schemas["results"]).select(
        "seq", "time_ns", "asset_id", "prediction", "ts", ENTRY, EXIT)


def asset_alarm_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per asset and UTC hour: scored logs, logs flagged as class 1 and the flag rate."""
    model = saved_forest(spark, root)
    logs = read_table(spark, root, "machine_logs").where(in_namespace("datain", "autogen", "ts_data"))
    valid = extract_features(logs).where(F.col("reason").isNull())
    scored = forest.score(valid, model)
    return (scored.groupBy("asset_id", ns_to_timestamp(floor_to("time_ns", NS_PER_HOUR)).alias("hour"))
            .agg(F.count(F.lit(1)).alias("scored"), F.count_if(F.col("prediction") == 1.0).alias("flagged"))
            .withColumn("flag_rate", F.col("flagged") / F.col("scored")))


def feature_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Per feature and UTC day, how far machine logs have moved from the rows the forest learned from.

    ``ks`` is 0 when both are distributed alike and 1 when they do not overlap.
    """
    names = F.array(*map(F.lit, FEATURES))
    values = F.inline(F.arrays_zip(names.alias("feature"), F.col("features").alias("value")))
    logs = extract_features(read_table(spark, root, "machine_logs")).where(F.col("reason").isNull())
    live = logs.select(ns_to_date("time_ns").alias("day"), values)
    found = distribution_distance(live, training_rows(spark, root).select(values), "feature", "day")
    return found.select("feature", "day", "live_n", "live_mean", F.col("reference_mean").alias("train_mean"), "ks")
