"""Telecom churn study: cleaning, profiling, encoding, splitting and classifiers.

The customer table is cleaned once (``prepare_customers``), profiled with
single-pass aggregates, encoded into a 32-entry unscaled feature vector
(``churn_features``) and split 70/30 by a reproducible hash order within each
class (``stratified_split``). Classifiers are MLlib estimators, except the
k-nearest-neighbour vote, which uses the blocked exact neighbour search.

Exact stratification needs each row's position within its class. A class
holds most of the rows, so positions come from a range-partitioned rank
(offsets per slice) rather than a window over the whole class.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import profiling
from quarry.operators.hinge_grid import hinge_weights, search_hinge_grid
from quarry.operators.logistic_grid import fit_logistic_grid, held_out_scores, log_grid
from quarry.operators.metrics import binary_metrics, roc_auc
from quarry.operators.neighbors import knn_join
from quarry.operators.pivot_search import PivotIndex
from quarry.operators.relational import global_rank, union_all
from quarry.operators.tree_grid import GRIDS, search_tree_grids, tree_scores
from quarry.session import write_version
from quarry.sources.schemas import TABLE_SCHEMAS
from quarry.sources.tables import load_table, stored_table

SEED = 17
NUMERIC_COLUMNS = ["tenure", "MonthlyCharges", "TotalCharges"]
DESCRIBED_NUMERIC = ["SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges"]
BINARY_FEATURES = ["gender", "SeniorCitizen", "Partner", "Dependents", "PaperlessBilling"]
ONE_HOT_FEATURES = [
    "Contract",
    "DeviceProtection",
    "InternetService",
    "MultipleLines",
    "OnlineBackup",
    "OnlineSecurity",
    "PaymentMethod",
    "StreamingMovies",
    "StreamingTV",
    "TechSupport",
]
DROPPED_LEVEL = "No internet service"
INTERNET_SERVICES = ["OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies"]
CUSTOMER_COLUMNS = [
    "customerID", "gender", "SeniorCitizen", "Partner", "Dependents", "tenure", "PhoneService",
    "MultipleLines", "InternetService", "OnlineSecurity", "OnlineBackup", "DeviceProtection",
    "TechSupport", "StreamingTV", "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod",
    "MonthlyCharges", "TotalCharges", "Churn",
]
SVM_CS = [0.01, 0.02, 0.03, 0.04, 0.05, 0.06]
BASE_SETTINGS = {
    "knn": "k=5", "decision_tree": "max_depth=10", "random_forest": "trees=100",
    "linear_svm": "C=0.025", "logistic": "C=1", "boosted_trees": "rounds=100",
}
TEST_SHARE = 0.3
#: Candidate thresholds of a tree split; more than the distinct months of tenure, so each is one.
TREE_BINS = 128
#: Partitions of the rows that models are trained on. Sampling in a forest depends on them, whatever the session's settings.
TRAINING_PARTITIONS = 32
FOLDS = 5
#: Customers up to which all pairs are compared to find neighbours.
ALL_PAIRS_ROWS = 16_384


# ---------------------------------------------------------------- cleaning and profiling


def prepare_customers(raw: DataFrame) -> DataFrame:
    """Distinct rows; unparseable total charges become tenure * monthly charges, flagged."""
    rows = raw.select(*CUSTOMER_COLUMNS).distinct()
    parsed = F.trim(F.col("TotalCharges")).try_cast("double")
    fallback = F.col("tenure").cast("double") * F.col("MonthlyCharges")
    return rows.select(
        *[c for c in CUSTOMER_COLUMNS if c not in ("TotalCharges", "Churn")],
        F.coalesce(parsed, fallback).alias("TotalCharges"),
        "Churn",
        parsed.isNull().alias("charges_repaired"),
        F.col("TotalCharges").alias("_raw_total"),
    )


def churn_data_prep(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The clean table and the log of repaired raw values with their replacements."""
    prepared = prepare_customers(raw)
    repairs = prepared.filter("charges_repaired").select(
        "customerID", F.col("_raw_total").alias("raw_total_charges"), F.col("TotalCharges").alias("replacement")
    )
    return prepared.drop("_raw_total"), repairs


def column_roles(prepared: DataFrame) -> DataFrame:
    cols = [c for c in prepared.columns if c != "charges_repaired"]
    counts = profiling.distinct_counts(prepared, cols)
    role = (
        F.when(F.col("column_name") == "customerID", "id")
        .when(F.col("column_name") == "Churn", "target")
        .when(F.col("column_name").isin(NUMERIC_COLUMNS), "numeric")
        .when(F.col("distinct_values") == 2, "binary")
        .otherwise("categorical")
    )
    names = prepared.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in cols])).alias("column_name"))
    return names.join(counts, "column_name", "left").select(
        "column_name", role.alias("role"), F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values")
    )


def level_features(prepared: DataFrame) -> list[str]:
    """Columns whose role is binary or categorical (one small row per column)."""
    roles = column_roles(prepared).filter(F.col("role").isin("binary", "categorical"))
    return sorted(r["column_name"] for r in roles.select("column_name").collect())


def churn_rate_by_level(prepared: DataFrame) -> DataFrame:
    feats = level_features(prepared)
    stacked = prepared.select(
        F.col("Churn"),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("level")) for c in feats])
        ).alias("_s"),
    ).select("_s.*", "Churn")
    return (
        stacked.filter(F.col("level").isNotNull())
        .groupBy("feature", "level")
        .agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("Churn") == "Yes").alias("_yes"))
        .select("feature", "level", "customers", (100.0 * F.col("_yes") / F.col("customers")).alias("churn_pct"))
    )


def churn_rate_spread(rates: DataFrame) -> DataFrame:
    spread = rates.groupBy("feature").agg((F.max("churn_pct") - F.min("churn_pct")).alias("spread"))
    median = spread.select(F.median("spread")).scalar()
    w = Window.orderBy(F.col("spread").desc(), F.col("feature"))
    return spread.select("feature", "spread", F.row_number().over(w).alias("rank"), median.alias("median_spread"))


def redundant_feature_check(prepared: DataFrame) -> DataFrame:
    pairs = [("PhoneService", "MultipleLines", "No phone service")] + [
        ("InternetService", c, DROPPED_LEVEL) for c in INTERNET_SERVICES
    ]
    entries = []
    for a, b, level in pairs:
        cond_a = F.coalesce(F.col(a) == "No", F.lit(False))
        cond_b = F.coalesce(F.col(b) == level, F.lit(False))
        differ = F.count_if(cond_a != cond_b)
        entries.append(
            F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), (differ == 0).alias("equivalent"),
                     differ.alias("disagreements"))
        )
    return prepared.agg(F.array(*entries).alias("_c")).select(F.inline("_c"))


def phone_count_reconciliation(prepared: DataFrame) -> DataFrame:
    return prepared.agg(
        F.count_if(F.col("PhoneService") == "Yes").alias("phone_yes"),
        F.count_if(F.col("MultipleLines").isin("Yes", "No")).alias("lines_yes_or_no"),
    ).withColumn("reconciles", F.col("phone_yes") == F.col("lines_yes_or_no"))


def numeric_histogram_by_churn(prepared: DataFrame, bins: int = 20) -> DataFrame:
    parts = [
        profiling.histogram(prepared, c, bins, "Churn", ["Yes", "No"]).withColumnRenamed("_class", "churn")
        for c in NUMERIC_COLUMNS
    ]
    return union_all(*parts)


def string_columns(prepared: DataFrame) -> list[str]:
    return [f.name for f in prepared.schema.fields if f.dataType.simpleString() == "string"]


# ---------------------------------------------------------------- encoding and splits


def churn_features(prepared: DataFrame) -> DataFrame:
    """Label and 32 unscaled features: two numerics, five 0/1 codes, ten one-hot blocks.

    Levels are read from the data (a handful per column): 0/1 codes give 0 to
    the level first in ascending order; one-hot blocks list levels ascending,
    leaving out 'No internet service'.
    """
    rows = prepared.filter(
        (F.col("TotalCharges") != 0) & F.col("MonthlyCharges").isNotNull() & F.col("TotalCharges").isNotNull()
    )
    levels = rows.agg(
        *[F.min(c).alias(f"min_{c}") for c in BINARY_FEATURES],
        *[F.array_sort(F.collect_set(c)).alias(f"lv_{c}") for c in ONE_HOT_FEATURES],
    ).first()
    parts = [F.array(F.col("tenure").cast("double"), F.col("MonthlyCharges").cast("double"))]
    parts.append(
        F.array(*[(F.col(c) != F.lit(levels[f"min_{c}"])).cast("double") for c in BINARY_FEATURES])
    )
    for c in ONE_HOT_FEATURES:
        kept = [v for v in levels[f"lv_{c}"] if v != DROPPED_LEVEL]
        parts.append(F.array(*[(F.col(c) == F.lit(v)).cast("double") for v in kept]))
    return rows.select(
        "customerID",
        F.when(F.col("Churn") == "Yes", 1).otherwise(0).alias("label"),
        F.concat(*parts).alias("features"),
    )


def hash_positions(features: DataFrame) -> DataFrame:
    """Position of each customer within its class by (md5 of id, id), and the class size."""
    keyed = features.select("customerID", "label", F.md5(F.encode("customerID", "UTF-8")).alias("_h"))
    ranked = global_rank(keyed, [F.col("_h"), F.col("customerID")], "_pos", keys=["label"])
    sizes = features.groupBy("label").agg(F.count(F.lit(1)).alias("_n"))
    return ranked.join(F.broadcast(sizes), "label").withColumn(
        "_test_n", F.floor(F.lit(TEST_SHARE) * F.col("_n") + 0.5)
    )


def stratified_split(features: DataFrame) -> DataFrame:
    pos = hash_positions(features)
    return pos.select(
        "customerID", "label", F.when(F.col("_pos") <= F.col("_test_n"), "test").otherwise("train").alias("split")
    )


def stratified_folds(features: DataFrame, folds: int = FOLDS) -> DataFrame:
    pos = hash_positions(features).filter(F.col("_pos") > F.col("_test_n"))
    return pos.select(
        "customerID", "label", F.pmod(F.col("_pos") - F.col("_test_n") - 1, F.lit(folds)).cast("int").alias("fold")
    )


def churn_risk_list(features: DataFrame, folds: int = FOLDS, c: float = 1.0) -> DataFrame:
    """Customers who are still here by their risk of leaving, highest first.

    Each is scored by a logistic regression fitted without the customer's own
    fold. It is an error if the rows to fit lack leavers or stayers.
    """
    fold = F.pmod(F.col("_pos") - 1, F.lit(folds)).cast("int")
    placed = hash_positions(features).select("customerID", fold.alias("fold"))
    points = write_version(features.join(placed, "customerID"), "churn_risk_folds")
    present = points.select("fold", "label").distinct().collect()
    for held_out in range(folds):
        if {r["label"] for r in present if r["fold"] != held_out} != {0, 1}:
            raise ValueError(f"the customers outside fold {held_out} don't have both labels")
    weights = fit_logistic_grid(points.select("features", "label", "fold"), [c], folds)
    models = features.sparkSession.createDataFrame([(f, w[0].tolist()) for f, w in enumerate(weights)], "fold int, weights array<double>")
    products = F.zip_with(F.concat("features", F.array(F.lit(1.0))), "weights", lambda x, w: x * w)
    margin = F.aggregate(products, F.lit(0.0), lambda total, x: total + x)
    scored = points.filter("label = 0").join(F.broadcast(models), "fold").select("customerID", "fold", (1 / (1 + F.exp(-margin))).alias("probability"))
    ranked = global_rank(write_version(scored, "churn_risk_scores"), [F.col("probability").desc(), F.col("customerID")])
    return ranked.select("customerID", "fold", "probability", F.col("rank").cast("bigint").alias("rank"))


def split_features(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    split = stratified_split(features).select("customerID", "split")
    tagged = write_version(features.join(split, "customerID"), "churn_split")
    return tagged.filter(F.col("split") == "train").drop("split"), tagged.filter(F.col("split") == "test").drop("split")


# ---------------------------------------------------------------- k nearest neighbours


def nearest_customers(queries: DataFrame, corpus: DataFrame, k: int, exclude_col: str | None = None) -> DataFrame:
    """The k nearest customers and their labels. Both ways are exact; sorting into blocks only pays for large tables."""
    if corpus.count() <= ALL_PAIRS_ROWS:
        return knn_join(queries, corpus, k, id_col="customerID", vec_col="vec", exclude_col=exclude_col, payload=["nb_label"])
    return PivotIndex(corpus, id_col="customerID").nearest(queries, k, exclude_col, ["nb_label"])


def knn_scores(train: DataFrame, test: DataFrame, k: int = 5) -> DataFrame:
    """Share of churners among each test customer's k nearest training customers."""
    corpus = train.select("customerID", F.col("features").alias("vec"), F.col("label").alias("nb_label"))
    queries = test.select("customerID", F.col("features").alias("vec"))
    nn = nearest_customers(queries, corpus, k)
    prob = nn.groupBy(F.col("query_id").alias("customerID")).agg(F.avg("nb_label").alias("probability"))
    return test.select("customerID", "label").join(prob, "customerID").select(
        "customerID", "label", "probability", (F.col("probability") > 0.5).cast("int").alias("prediction")
    )


def knn_grid_search(folded: DataFrame, max_k: int = 34) -> DataFrame:
    """Cross-validated accuracy for every k in 1..max_k from one search of max_k neighbours.

    Each training customer's max_k nearest customers in the other folds are
    found once; the vote for k uses the first k of them.
    """
    points = folded.select("customerID", F.col("features").alias("vec"), "fold", "label")
    corpus = points.select("customerID", "vec", "fold", F.col("label").alias("nb_label"))
    nn = nearest_customers(points.drop("label"), corpus, max_k, exclude_col="fold")
    w = Window.partitionBy("query_id").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    votes = nn.withColumn("_pos", F.sum("nb_label").over(w)).join(
        points.select(F.col("customerID").alias("query_id"), "fold", "label"), "query_id"
    )
    correct = ((F.col("_pos") / F.col("rank") > 0.5).cast("int") == F.col("label")).cast("double")
    per_fold = votes.groupBy(F.col("rank").alias("k"), "fold").agg(F.avg(correct).alias("acc"))
    scores = per_fold.groupBy("k").agg(F.avg("acc").alias("cv_accuracy"))
    best = Window.orderBy(F.col("cv_accuracy").desc(), F.col("k"))
    return scores.select(
        F.col("k").cast("int").alias("k"), "cv_accuracy", (F.row_number().over(best) == 1).alias("chosen")
    )


def logistic_cv(folded: DataFrame, cs: list[float] | None = None, folds: int = FOLDS) -> DataFrame:
    """Five-fold cross-validated ROC AUC of L2 logistic regression for every C of the grid.

    All (C, fold) models are fitted together (see ``fit_logistic_grid``);
    each fold's rows are scored by its models and the AUCs are exact.
    """
    cs = cs or log_grid(-3.0, 1.0, 500)
    points = write_version(folded.select("features", "label", "fold"), "churn_folds")
    weights = fit_logistic_grid(points, cs, folds)
    scores = held_out_scores(points, weights)
    auc = roc_auc(scores, keys=["c", "fold"])
    cv = auc.groupBy("c").agg(F.avg("roc_auc").alias("cv_auc"))
    grid = folded.sparkSession.createDataFrame([(i, float(c)) for i, c in enumerate(cs)], "c int, value double")
    best = Window.orderBy(F.col("cv_auc").desc_nulls_last(), F.col("value"))
    return grid.join(cv, "c").select(
        F.col("value").alias("c"), "cv_auc", (F.row_number().over(best) == 1).alias("chosen")
    )


# ---------------------------------------------------------------- MLlib classifiers


def _vectors(df: DataFrame) -> DataFrame:
    return df.withColumn("fv", array_to_vector("features"))


def _training_vectors(train: DataFrame) -> DataFrame:
    """Rows in an order and partitioning that depend on ``customerID`` alone, so that a seed gives the same model again."""
    return _vectors(train.repartition(TRAINING_PARTITIONS, "customerID").sortWithinPartitions("customerID"))


def _scored(model, test: DataFrame) -> DataFrame:
    out = model.transform(_vectors(test))
    p1 = vector_to_array("probability")[1]
    return out.select("customerID", "label", p1.alias("probability")).withColumn(
        "prediction", (F.col("probability") > 0.5).cast("int")
    )


def decision_tree_model(train: DataFrame, max_depth: int = 10, seed: int = SEED):
    est = DecisionTreeClassifier(
        featuresCol="fv", labelCol="label", maxDepth=max_depth, minInstancesPerNode=1,
        impurity="gini", seed=seed, maxBins=TREE_BINS,
    )
    return est.fit(_training_vectors(train))


def random_forest_model(train: DataFrame, trees: int = 100, max_depth: int = 10, features_per_split: int = 5,
                        leaf_size: int = 1, seed: int = SEED):
    est = RandomForestClassifier(
        featuresCol="fv", labelCol="label", numTrees=trees, maxDepth=max_depth,
        featureSubsetStrategy=str(features_per_split), minInstancesPerNode=leaf_size,
        impurity="gini", bootstrap=True, seed=seed, maxBins=TREE_BINS,
    )
    return est.fit(_training_vectors(train))


def logistic_model(train: DataFrame, c: float = 1.0, max_iter: int = 100):
    """L2 logistic regression; summed log loss + ||w||^2 / (2C) is MLlib's mean loss with regParam 1/(C n)."""
    n = train.count()
    est = LogisticRegression(
        featuresCol="fv", labelCol="label", regParam=1.0 / (c * n), elasticNetParam=0.0,
        standardization=False, maxIter=max_iter, fitIntercept=True,
    )
    return est.fit(_training_vectors(train))


def boosted_trees_model(train: DataFrame, rounds: int = 100, max_depth: int = 2, seed: int = SEED):
    est = GBTClassifier(
        featuresCol="fv", labelCol="label", maxIter=rounds, maxDepth=max_depth, lossType="logistic",
        seed=seed, maxBins=TREE_BINS,
    )
    return est.fit(_training_vectors(train))


def linear_svm_scores(train: DataFrame, test: DataFrame, c: float = 0.025) -> DataFrame:
    """Hinge-loss linear SVM, with probabilities from a logistic fit on the training margins."""
    weights = F.array(*map(F.lit, hinge_weights(train, "customerID", c)))
    products = F.zip_with(F.concat("features", F.array(F.lit(1.0))), weights, lambda x, w: x * w)
    margin = F.aggregate(products, F.lit(0.0), lambda total, x: total + x)

    def margins(df: DataFrame) -> DataFrame:
        return df.select("customerID", "label", array_to_vector(F.array(margin)).alias("m"))

    platt = LogisticRegression(featuresCol="m", labelCol="label", regParam=0.0, maxIter=100).fit(margins(train))
    scored = platt.transform(margins(test))
    p1 = vector_to_array("probability")[1]
    return scored.select("customerID", "label", p1.alias("probability")).withColumn(
        "prediction", (F.col("probability") > 0.5).cast("int")
    )


def tuned_settings(folded: DataFrame, tree_grids: dict[str, dict[str, list[float]]] | None = None, svm_cs: list[float] | None = None) -> DataFrame:
    """Best setting of the tree, forest, SVM and boosting models by cross-validated accuracy.

    Ties go to the first setting in grid order. Returns ``model``, ``best_params``
    as text, ``values`` of the setting, and ``cv_accuracy``.
    """
    tree_grids, svm_cs = tree_grids or GRIDS, svm_cs or SVM_CS
    trees = write_version(search_tree_grids(folded, "customerID", tree_grids), "churn_tree_grid")
    svm = search_hinge_grid(folded, "customerID", svm_cs)
    every = trees.unionByName(svm.select(F.lit("linear_svm").alias("family"), "place", F.array("c").alias("values"), "cv_accuracy"))
    # Mean accuracies that differ by rounding alone are equal.
    rank = F.struct(F.round("cv_accuracy", 12), -F.col("place"))
    best = every.groupBy("family").agg(F.max_by(F.struct("values", "cv_accuracy"), rank).alias("best"))
    names = {family: list(grid) for family, grid in tree_grids.items()} | {"linear_svm": ["C"]}
    labels = F.create_map(*[x for family, own in names.items() for x in (F.lit(family), F.array(*map(F.lit, own)))])
    number = lambda v: F.regexp_replace(F.round(v, 6).cast("string"), r"\.0$", "")
    text = F.array_join(F.zip_with(labels[F.col("family")], "best.values", lambda name, v: F.concat(name, F.lit("="), number(v))), ", ")
    return every.sparkSession.createDataFrame(
        best.select(F.concat("family", F.lit("_churn")).alias("model"), text.alias("best_params"), "best.values", "best.cv_accuracy").collect(),
        "model string, best_params string, values array<double>, cv_accuracy double",
    )


def compare_models(features: DataFrame, settings: DataFrame | None = None) -> DataFrame:
    """Test-set metrics of the six models, with their base settings and with tuned ones, and the setting of each.

    ``settings`` are those of ``tuned_settings``, searched for if not given.
    """
    train, test = split_features(features)
    folded = write_version(train.join(stratified_folds(features).select("customerID", "fold"), "customerID"), "churn_folds")
    chosen = {r["model"].removesuffix("_churn"): r for r in (settings or tuned_settings(folded)).collect()}
    best_k = int(knn_grid_search(folded, 34).filter("chosen").first()["k"])
    best_c = float(logistic_cv(folded).filter("chosen").first()["c"])
    runs = {
        ("knn", "tuned", f"k={best_k}"): knn_scores(train, test, best_k),
        ("logistic", "tuned", f"C={best_c:.6g}"): _scored(logistic_model(train, c=best_c), test),
        ("linear_svm", "tuned", chosen["linear_svm"]["best_params"]): linear_svm_scores(train, test, chosen["linear_svm"]["values"][0]),
    }
    for family in GRIDS:
        scores = tree_scores(train, test, "customerID", family, chosen[family]["values"])
        runs[family, "tuned", chosen[family]["best_params"]] = scores.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
    for name, scores in base_model_scores(train, test).items():
        runs[name, "base", BASE_SETTINGS[name]] = scores
    parts = []
    for (name, stage, setting), scores in runs.items():
        metrics = binary_metrics(write_version(scores, f"churn_scores_{name}_{stage}"))
        parts.append(metrics.select(F.lit(f"{name}_churn").alias("model"), F.lit(stage).alias("stage"), F.lit(setting).alias("setting"), "*"))
    return write_version(union_all(*parts), "churn_model_comparison")


def base_model_scores(train: DataFrame, test: DataFrame) -> dict[str, DataFrame]:
    """Test-set scores of the six base classifiers."""
    return {
        "knn": knn_scores(train, test, 5),
        "decision_tree": _scored(decision_tree_model(train), test),
        "random_forest": _scored(random_forest_model(train), test),
        "linear_svm": linear_svm_scores(train, test),
        "logistic": _scored(logistic_model(train), test),
        "boosted_trees": _scored(boosted_trees_model(train), test),
    }


def prediction_distribution(test: DataFrame, tenure: DataFrame, scores: dict[str, DataFrame], bins: int = 20) -> DataFrame:
    """Tenure histograms of predicted churners per model and of actual churners, shared edges."""
    base = test.select("customerID", "label").join(tenure, "customerID")
    lo = base.select(F.min(F.col("tenure").cast("double"))).scalar()
    hi = base.select(F.max(F.col("tenure").cast("double"))).scalar()
    series = [base.filter(F.col("label") == 1).select(F.lit("actual").alias("series"), "tenure")]
    for name, s in scores.items():
        series.append(
            s.filter(F.col("prediction") == 1).join(tenure, "customerID").select(F.lit(f"{name}_churn").alias("series"), "tenure")
        )
    rows = union_all(*series)
    from quarry.functions.expressions import equal_width_bin

    counts = rows.select("series", equal_width_bin("tenure", lo, hi, bins).alias("bin")).groupBy("series", "bin").agg(
        F.count(F.lit(1)).alias("count")
    )
    names = ["actual", *(f"{name}_churn" for name in scores)]
    grid = test.sparkSession.range(1).select(F.explode(F.array(*[F.lit(n) for n in names])).alias("series")).select(
        "series", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    )
    width = (hi - lo) / F.lit(float(bins))
    return grid.join(counts, ["series", "bin"], "left").select(
        "series",
        F.col("bin").cast("int").alias("bin"),
        (lo + (F.col("bin") - 1) * width).alias("lower"),
        (lo + F.col("bin") * width).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )


# ---------------------------------------------------------------- jobs


def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_customers(load_table(spark, data_dir, "telecom_users")).drop("_raw_total")


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_version(churn_features(_prepared(spark, data_dir)), "churn_features")


def churn_data_prep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    clean, repairs = churn_data_prep(load_table(spark, data_dir, "telecom_users"))
    write_version(repairs, "telecom_charge_repairs")
    return write_version(clean, "telecom_users_clean")


def table_null_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [profiling.null_profile(stored_table(spark, data_dir, t), t) for t in TABLE_SCHEMAS]
    return union_all(*parts)


def churn_describe_numeric_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_numeric(write_version(_prepared(spark, data_dir), "telecom_users_clean"), DESCRIBED_NUMERIC)


def churn_describe_categorical_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = _prepared(spark, data_dir)
    return profiling.describe_categorical(prepared, string_columns(prepared))


def churn_column_roles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_roles(_prepared(spark, data_dir))


def churn_corr_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.corr_matrix(_prepared(spark, data_dir), NUMERIC_COLUMNS)


def numeric_histogram_by_churn_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return numeric_histogram_by_churn(_prepared(spark, data_dir))


def phone_lines_crosstab_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.crosstab(_prepared(spark, data_dir), "PhoneService", "MultipleLines")


def redundant_feature_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return redundant_feature_check(_prepared(spark, data_dir))


def phone_count_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return phone_count_reconciliation(_prepared(spark, data_dir))


def churn_rate_by_level_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_rate_by_level(_prepared(spark, data_dir))


def churn_rate_spread_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_rate_spread(churn_rate_by_level(_prepared(spark, data_dir)))


def churn_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_features(_prepared(spark, data_dir))


def churn_risk_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_version(churn_risk_list(_features(spark, data_dir)), "churn_risk_list")


def stratified_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stratified_split(_features(spark, data_dir))


def stratified_folds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stratified_folds(_features(spark, data_dir))


def knn_churn_job(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = split_features(_features(spark, data_dir))
    return knn_scores(train, test, 5)


def churn_knn_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return binary_metrics(write_version(knn_churn_job(spark, data_dir), "churn_scores_knn"))


def knn_grid_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    features = _features(spark, data_dir)
    folds = stratified_folds(features).select("customerID", "fold")
    folded = write_version(features.join(folds, "customerID"), "churn_folds")
    return knn_grid_search(folded, 34)


def logistic_cv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    features = _features(spark, data_dir)
    folds = stratified_folds(features).select("customerID", "fold")
    return logistic_cv(features.join(folds, "customerID"))


def churn_model_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The churn study end to end: clean, profile, encode, split, fit, tune and compare.

    Writes the clean table and its profiles, and returns the test-set metrics of
    six classifiers before and after tuning, with the settings used.
    """
    clean, repairs = churn_data_prep(load_table(spark, data_dir, "telecom_users"))
    clean = write_version(clean, "telecom_users_clean")
    write_version(repairs, "telecom_charge_repairs")
    write_version(profiling.describe_numeric(clean, DESCRIBED_NUMERIC), "telecom_numeric_profile")
    write_version(churn_rate_spread(churn_rate_by_level(clean)), "telecom_churn_rate_spread")
    return compare_models(write_version(churn_features(clean), "churn_features"))


def grid_search_churn_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best settings of the tree, forest, SVM and boosting models."""
    features = _features(spark, data_dir)
    folded = write_version(features.join(stratified_folds(features).select("customerID", "fold"), "customerID"), "churn_folds")
    return tuned_settings(folded).drop("values")


def compare_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-set metrics of the six models before and after tuning."""
    return compare_models(_features(spark, data_dir)).drop("setting")


def decision_tree_churn_job(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = split_features(_features(spark, data_dir))
    return _scored(decision_tree_model(train), test)


def random_forest_churn_job(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = split_features(_features(spark, data_dir))
    return _scored(random_forest_model(train), test)


def linear_svm_churn_job(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = split_features(_features(spark, data_dir))
    return linear_svm_scores(train, test)


def logistic_churn_job(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = split_features(_features(spark, data_dir))
    return _scored(logistic_model(train), test)


def boosted_trees_churn_job(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = split_features(_features(spark, data_dir))
    return _scored(boosted_trees_model(train), test)


def prediction_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    features = _features(spark, data_dir)
    train, test = split_features(features)
    tenure = _prepared(spark, data_dir).select("customerID", "tenure")
    scores = {k: write_version(v, f"churn_scores_{k}") for k, v in base_model_scores(train, test).items()}
    return prediction_distribution(test, tenure, scores)
