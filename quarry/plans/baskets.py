"""Next-basket recommender: data preparation, product features, neighbours and ranking.

The job answers "which ten products will each customer buy next?":

1. validate products and order lines, attach aisle and department, and hold
   out each user's last order (``prepare_baskets``);
2. describe each product by how it is bought (``product_features``) and drop
   products never re-ordered after a gap (``cold_products``);
3. place products in a feature space of four unscaled numerics and four
   one-hot categories (``product_matrix``) and find each product's ten
   nearest products exactly (``product_neighbors``);
4. expand each user's most-bought products with their neighbours and keep the
   ten best scores (``recommend``); score offline against the held-out order
   (``evaluate_recommendations``).

Shuffles: lines are shuffled once by user for de-duplication and the last
order, into partitions of bounded size (many of them in two steps); product features shuffle by product
after aggregation in every task, so a staple bought by a tenth of all lines is
spread over many tasks; the neighbour table, bounded by the catalogue size times ten,
is broadcast behind a row-count check.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.contracts import table_contract
from quarry.operators.model_store import ModelStore
from quarry.operators.neighbors import knn_join
from quarry.operators.pivot_search import PivotIndex
from quarry.operators.relational import BROADCAST_ROW_LIMIT, join_dimension, partition_by_size, semi_join, top_k_per_group, union_all
from quarry.session import artefact_path, write_version
from quarry.sources.tables import csv_sink, load_table

PRODUCT_COLUMNS = ["product_id", "product_name", "aisle_id", "department_id", "aisle", "department"]
TRANSACTION_COLUMNS = [
    "order_id",
    "user_id",
    "order_number",
    "order_dow",
    "order_hour_of_day",
    "days_since_prior_order",
    "product_id",
    "add_to_cart_order",
    "reordered",
]
#: Order lines of a partition by user, about, however many lines there are.
LINES_PER_PARTITION = 300_000
#: Up to so many products, comparing all pairs is faster than sorting them into blocks.
ALL_PAIRS_PRODUCTS = 16_384
FEATURE_NUMERICS = ["n_users", "mean_days_between_orders", "median_cart_position", "total_reordered"]
FEATURE_CATEGORIES = ["aisle_id", "department_id", "dow_level", "hour_level"]


# ---------------------------------------------------------------- preparation


def lines_by_user(lines: DataFrame, n_lines: int) -> DataFrame:
    """The lines partitioned by user, in as many partitions as their number needs, so that a task's memory stays the same."""
    return partition_by_size(lines, ["user_id"], n_lines, LINES_PER_PARTITION)


def prepare_baskets(products: DataFrame, transactions: DataFrame) -> DataFrame:
    """Distinct lines of known products with aisle, department, last order and split.

    ``split`` is 'test' on each user's highest order_number and 'train'
    elsewhere, so a user with one order has only test rows.
    """
    table_contract(products, PRODUCT_COLUMNS, "products")
    table_contract(transactions, TRANSACTION_COLUMNS, "transactions")
    dims = products.select("product_id", "aisle_id", "department_id").dropDuplicates(["product_id"])
    known = join_dimension(transactions.select(*TRANSACTION_COLUMNS), dims, "product_id", "inner")
    known = lines_by_user(known.select(*TRANSACTION_COLUMNS, "aisle_id", "department_id"), transactions.count()).distinct()
    last = F.max("order_number").over(Window.partitionBy("user_id"))
    return known.withColumn("last_order", last).withColumn(
        "split", F.when(F.col("order_number") == F.col("last_order"), "test").otherwise("train")
    )


def train_rows(prepared: DataFrame) -> DataFrame:
    return prepared.filter(F.col("split") == "train")


def test_rows(prepared: DataFrame) -> DataFrame:
    return prepared.filter(F.col("split") == "test")


# ---------------------------------------------------------------- features


def product_features(train: DataFrame, approximate: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Per-product buyers, typical weekday, hour and cart position, reorder gap and total.

    Exact medians buffer one counter per distinct value, so with weekdays,
    hours and cart positions the buffers stay tiny and partial aggregation
    works map-side. ``approximate`` swaps them for ``percentile_approx``
    within ``1 / accuracy`` of the middle rank.

    A buyer counts on the first of their lines of the product. Counting distinct
    buyers instead would build and merge the medians' buffers for every buyer.
    """

    def med(c: str):
        if approximate:
            return F.percentile_approx(c, 0.5, accuracy).cast("double")
        return F.median(c).cast("double")

    line = F.row_number().over(Window.partitionBy("user_id", "product_id").orderBy("order_number"))
    return train.withColumn("_buyer", F.when(line == 1, F.col("user_id"))).groupBy("product_id").agg(
        F.max("aisle_id").alias("aisle_id"),
        F.max("department_id").alias("department_id"),
        F.count("_buyer").alias("n_users"),
        med("order_dow").alias("median_dow"),
        med("order_hour_of_day").alias("median_hour_of_day"),
        F.avg("days_since_prior_order").alias("mean_days_between_orders"),
        med("add_to_cart_order").alias("median_cart_position"),
        F.sum("reordered").cast("bigint").alias("total_reordered"),
    )


def cold_products(features: DataFrame) -> DataFrame:
    """Products whose train lines all lie in users' first orders (no reorder gap)."""
    return features.filter(F.col("mean_days_between_orders").isNull()).select("product_id", "n_users")


def warm_products(features: DataFrame) -> DataFrame:
    return features.filter(F.col("mean_days_between_orders").isNotNull())


def product_space(features: DataFrame) -> DataFrame:
    """Compact form of the product matrix: numerics in ``vec``, category codes in ``codes``.

    The one-hot product matrix differs from another row by exactly 2 in
    squared distance per differing category, so searching this form with a
    mismatch penalty of 2 gives the matrix's exact distances.
    """
    warm = warm_products(features)
    return warm.select(
        "product_id",
        F.array(*[F.col(c).cast("double") for c in FEATURE_NUMERICS]).alias("vec"),
        F.array(
            F.col("aisle_id").cast("bigint"),
            F.col("department_id").cast("bigint"),
            F.floor("median_dow").cast("bigint"),
            F.floor("median_hour_of_day").cast("bigint"),
        ).alias("codes"),
    )


def _levels(space: DataFrame) -> list[list[int]]:
    """Distinct values of each category among warm products (a few hundred at most)."""
    row = space.agg(
        *[F.array_sort(F.collect_set(F.col("codes")[i])).alias(f"l{i}") for i in range(4)]
    ).first()
    return [list(row[f"l{i}"]) for i in range(4)]


def one_hot_blocks(code_cols, levels: list[list[int]]):
    """One-hot entries per category in ascending level order, as array expressions."""
    def indicator(code):
        return lambda x: F.when(x == code, 1.0).otherwise(0.0)

    blocks = []
    for code, values in zip(code_cols, levels):
        lit_levels = F.array(*[F.lit(v).cast("bigint") for v in values])
        blocks.append(F.transform(lit_levels, indicator(code)))
    return blocks


def product_matrix(features: DataFrame) -> DataFrame:
    """Unscaled numerics then one-hot aisle, department, truncated weekday and hour."""
    space = product_space(features)
    levels = _levels(space)
    codes = [F.col("codes")[i] for i in range(4)]
    return space.select(
        "product_id", F.concat(F.col("vec"), *one_hot_blocks(codes, levels)).alias("features")
    )


def product_neighbors(features: DataFrame, k: int = 10) -> DataFrame:
    """Exact ``k`` nearest warm products of every warm product, itself included at distance 0."""
    return nearest_products(write_version(product_space(features), "product_space"), k)


def nearest_products(space: DataFrame, k: int) -> DataFrame:
    """``k`` nearest products of every product in a stored product space, exactly.

    In a large catalogue only blocks of products that may be near enough are compared.
    """
    if space.count() <= ALL_PAIRS_PRODUCTS:
        nn = knn_join(space, space, k, id_col="product_id", vec_col="vec", codes_col="codes", code_penalty=2.0)
    else:
        nn = PivotIndex(space, id_col="product_id", vec_col="vec", codes_col="codes", code_penalty=2.0).nearest(space, k)
    return nn.select(
        F.col("query_id").alias("product_id"),
        F.col("rank").cast("int").alias("rank"),
        "neighbor_id",
        "distance",
    )


def serve_neighbors(stored: DataFrame, k: int) -> DataFrame:
    """A shorter list from a stored longer one: its rows with rank <= k, unchanged.

    A stored list that is too short is an error, unless it already names every product.
    """
    longest, products = stored.agg(F.max("rank"), F.countDistinct("product_id")).first()
    if longest is not None and longest < min(k, products):
        raise ValueError(f"the stored lists hold {longest} neighbours; {k} are asked for")
    return stored.filter(F.col("rank") <= k)


def neighbor_requests(space: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Answer requests for neighbour lists of the given lengths, in order; one row about each answer.

    A request is served from the shortest stored list that is long enough. Only
    without one is a new search made, and its list stored.
    """
    stored: dict[int, DataFrame] = {}
    answers = []
    for request, k in enumerate(lengths, start=1):
        searched = not any(length >= k for length in stored)
        if searched:
            stored[k] = write_version(nearest_products(space, k), f"product_neighbors_{k}")
        source = stored[min(length for length in stored if length >= k)]
        answer = write_version(serve_neighbors(source, k), "neighbor_answers")
        facts = [F.lit(request).alias("request"), F.lit(k).alias("k"), F.lit(searched).alias("searched")]
        answers.append(answer.agg(F.count(F.lit(1)).alias("neighbor_rows"), F.avg("distance").alias("mean_distance")).select(*facts, "neighbor_rows", "mean_distance"))
    return union_all(*answers)


# ---------------------------------------------------------------- ranking


def user_top_products(train: DataFrame, k: int = 10) -> DataFrame:
    """Each user's ``k`` most-bought products (lines per user and product), ties by product id."""
    weights = train.groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("weight"))
    ranked = top_k_per_group(
        weights, ["user_id"], [F.col("weight").desc(), F.col("product_id")], k
    )
    return ranked.select("user_id", F.col("rank").cast("int").alias("rank"), "product_id", "weight")


def recommend(history: DataFrame, neighbors: DataFrame, k: int = 10, dedupe: bool = True) -> DataFrame:
    """Expand history with neighbours; score (distance + 1) / weight, keep the ``k`` lowest.

    ``dedupe`` keeps each candidate's best score for the user; without it a
    product reached from two history products can appear twice.
    """
    nb = neighbors.select(
        F.col("product_id").alias("_h"), F.col("neighbor_id").alias("candidate"), "distance"
    )
    hist = history.select("user_id", F.col("product_id").alias("_h"), "weight")
    n_neighbors = nb.count()
    if n_neighbors <= BROADCAST_ROW_LIMIT:
        pairs = hist.join(F.broadcast(nb), "_h")
    else:
        # This join is by product, so the candidates have to be brought together by user again.
        hist = write_version(hist, "purchase_history")
        per_product = ceil(n_neighbors / nb.select("_h").distinct().count())
        pairs = lines_by_user(hist.join(nb, "_h"), hist.count() * per_product)
    scored = pairs.select(
        "user_id", "candidate", ((F.col("distance") + 1.0) / F.col("weight")).alias("score")
    )
    if dedupe:
        scored = scored.groupBy("user_id", "candidate").agg(F.min("score").alias("score"))
    ranked = top_k_per_group(scored, ["user_id"], [F.col("score"), F.col("candidate")], k)
    return ranked.select(
        "user_id", F.col("rank").cast("int").alias("rank"), F.col("candidate").alias("product_id"), "score"
    )


def evaluate_recommendations(recs: DataFrame, test: DataFrame, n: int = 10) -> DataFrame:
    """Precision at ``n`` and average precision at ``n`` against the held-out order.

    Average precision divides by min(n, products bought). Users evaluated have
    at least one recommendation and one test row.
    """
    # One set for each user keeps all steps on the partitions by user.
    bought = test.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.collect_set("product_id").alias("_bought"))
    top = recs.filter(F.col("rank") <= n).join(bought, "user_id", "inner")
    hits = top.select("user_id", "rank", F.size("_bought").alias("n_bought"), F.array_contains("_bought", F.col("product_id")).cast("int").alias("_hit"))
    w = Window.partitionBy("user_id").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    hits = hits.withColumn("_cum", F.sum("_hit").over(w))
    per_user = hits.groupBy("user_id").agg(
        (F.sum("_hit") / F.lit(float(n))).alias("precision"),
        (
            F.sum(F.when(F.col("_hit") == 1, F.col("_cum") / F.col("rank")).otherwise(0.0))
            / F.least(F.lit(n), F.first("n_bought"))
        ).alias("ap"),
    )
    return per_user.agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("precision").alias(f"precision_at_{n}"),
        F.avg("ap").alias(f"map_at_{n}"),
    )


def backtest(lines: DataFrame, folds: int = 3, k: int = 10) -> DataFrame:
    """Quality of three ways to recommend, on each of the last ``folds`` orders of every user.

    An order is predicted from the user's earlier ones: by the recommender, by
    the products bought most often ('history'), and by those that everyone buys
    most ('popular'). All three are judged on the users whom the recommender serves.
    """
    age = F.dense_rank().over(Window.partitionBy("user_id").orderBy(F.col("order_number").desc()))
    stored = write_version(lines.withColumn("order_age", age), "backtest_lines")
    aged = lines_by_user(stored, stored.count())
    parts = []
    for fold in range(1, folds + 1):
        train, test = aged.filter(F.col("order_age") > fold), aged.filter(F.col("order_age") == fold)
        history = write_version(user_top_products(train, k), "backtest_history")
        recs = write_version(recommend(history, stored_neighbors(product_features(train), "backtest", k), k), "backtest_recommendations")
        users = recs.select("user_id").distinct()
        # Sales are summed where the lines are stored, without bringing them together by user.
        sales = stored.filter(F.col("order_age") > fold).groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
        best = [r["product_id"] for r in sales.orderBy(F.col("n").desc(), "product_id").limit(k).collect()]
        ranked = F.posexplode(F.lit(best).cast("array<bigint>") if best else F.array().cast("array<bigint>")).alias("rank", "product_id")
        popular = users.select("user_id", ranked).withColumn("rank", F.col("rank") + 1)
        for method, found in (("recommender", recs), ("history", semi_join(history, users, "user_id")), ("popular", popular)):
            quality = evaluate_recommendations(found, test, k)
            parts.append(quality.select(F.lit(fold).alias("fold"), F.lit(method).alias("method"), "users", f"precision_at_{k}", f"map_at_{k}"))
    return union_all(*parts)


def submission_rows(recs: DataFrame) -> DataFrame:
    """One row per user: recommended ids in rank order joined by single spaces."""
    lists = recs.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", F.col("product_id").cast("string").alias("p")))).alias("_l")
    )
    return lists.select("user_id", F.array_join(F.transform("_l", lambda s: s["p"]), " ").alias("product_id"))


# ---------------------------------------------------------------- jobs


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "products"), load_table(spark, data_dir, "transactions")


def write_prepared(prepared: DataFrame, mode: str) -> DataFrame:
    """Write the main table partitioned by split, so train and test are its two partitions."""
    spark = prepared.sparkSession
    path = artefact_path(spark, mode, "baskets", _stamp())
    prepared.write.partitionBy("split").parquet(path)
    return spark.read.parquet(path).select(*TRANSACTION_COLUMNS, "aisle_id", "department_id", "last_order", "split")


def _stamp() -> str:
    import uuid

    return uuid.uuid4().hex[:12]


def basket_data_prep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    products, transactions = _inputs(spark, data_dir)
    return write_prepared(prepare_baskets(products, transactions), "train")


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    products, transactions = _inputs(spark, data_dir)
    return train_rows(prepare_baskets(products, transactions))


def product_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_features(_train(spark, data_dir))


def approx_product_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_features(_train(spark, data_dir), approximate=True)


def cold_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cold_products(product_features(_train(spark, data_dir)))


def product_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_matrix(product_features(_train(spark, data_dir)))


def stored_neighbors(features: DataFrame, mode: str, k: int = 10) -> DataFrame:
    """Compute and store the neighbour table of a mode; later requests read it back."""
    nn = product_neighbors(features, k)
    return write_version(nn, f"{mode}_product_neighbors")


def product_neighbors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    features = product_features(_train(spark, data_dir))
    return stored_neighbors(features, "train")


def neighbor_cache_serve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = product_neighbors_job(spark, data_dir)
    return serve_neighbors(stored, 5)


def neighbor_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five requests of different lengths against one stored product space."""
    space = write_version(product_space(product_features(_train(spark, data_dir))), "product_space")
    return neighbor_requests(space, [5, 10, 7, 20, 15])


def recommender_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest(prepare_baskets(*_inputs(spark, data_dir)))


def user_top_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_top_products(_train(spark, data_dir))


def recommend_from_lines(
    lines: DataFrame,
    mode: str,
    k: int = 10,
    users: int | Sequence[int] | DataFrame | None = None,
    neighbors: DataFrame | None = None,
) -> DataFrame:
    """Recommendations from the given training lines, for all users or only for ``users``.

    ``users`` is one id, a list of ids or a table with ``user_id``; null and
    repeated ids don't matter. ``neighbors`` is a stored neighbour table to use; without
    one, features and neighbours are computed from all lines and stored.
    """
    lines = write_version(lines, f"{mode}_lines")
    lines = lines_by_user(lines, lines.count())
    if neighbors is None:
        neighbors = stored_neighbors(product_features(lines), mode, k)
    else:
        neighbors = serve_neighbors(neighbors, k)
    if users is not None:
        if not isinstance(users, DataFrame):
            ids = [users] if isinstance(users, int) else users
            users = lines.sparkSession.createDataFrame([(u,) for u in ids], "user_id bigint")
        lines = semi_join(lines, users.select("user_id"), "user_id")
    recs = recommend(user_top_products(lines, k), neighbors, k)
    return write_version(recs, f"{mode}_recommendations")


def recommend_from_store(
    lines: DataFrame, mode: str, root: str, k: int = 10, users: int | Sequence[int] | DataFrame | None = None
) -> tuple[DataFrame, bool, bool]:
    """``recommend_from_lines`` with the model that ``root`` holds for these lines.

    Product features are computed and neighbours searched only if no earlier run
    has stored them, neighbours in lists of ``k`` or more. Also returns whether each
    of the two was done.
    """
    store = ModelStore(lines, root, mode)
    features, trained = store.load_or_make("features", lambda: product_features(lines_by_user(lines, lines.count())))
    neighbors, searched = store.longest_enough("neighbors", k, lambda: product_neighbors(features, k))
    return recommend_from_lines(lines, mode, k, users, neighbors), trained, searched


def recommender_runs(runs: Sequence[tuple[str, int, DataFrame]], root: str) -> DataFrame:
    """Recommendations by several runs over one model store; one row about each run.

    A run is a mode, a length of lists and the prepared lines. 'train' holds each
    user's last order back; 'inference' learns from all lines.
    """
    rows = []
    for number, (mode, k, prepared) in enumerate(runs, start=1):
        lines = train_rows(prepared) if mode == "train" else prepared
        recs, trained, searched = recommend_from_store(lines, mode, root, k)
        facts = {"run": number, "mode": mode, "k": k, "trained": trained, "searched": searched}
        numbers = [F.countDistinct("user_id").alias("users"), F.count(F.lit(1)).alias("recommendations"), F.avg("score").alias("mean_score")]
        rows.append(recs.agg(*numbers).select(*[F.lit(v).alias(c) for c, v in facts.items()], "users", "recommendations", "mean_score"))
    return union_all(*rows)


def recommend_for_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations for the users of the latest order batch, by the stored model of the order store if there is one."""
    users = load_table(spark, data_dir, "transaction_updates").select("user_id").distinct()
    lines = write_version(prepare_baskets(*_inputs(spark, data_dir)), "inference_lines")
    return recommend_from_store(lines, "inference", artefact_path(spark, "recommender"), users=users)[0]


def next_basket_recommend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend_from_lines(_train(spark, data_dir), "train")


def recommender_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    products, transactions = _inputs(spark, data_dir)
    prepared = write_prepared(prepare_baskets(products, transactions), "evaluation")
    recs = recommend_from_lines(train_rows(prepared), "train")
    test = test_rows(prepared)
    return evaluate_recommendations(recs, lines_by_user(test, test.count() + recs.count()), 10)


def recommendation_submission_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inference mode: every kept line trains; artefacts live apart from train mode."""
    products, transactions = _inputs(spark, data_dir)
    prepared = prepare_baskets(products, transactions)
    recs = recommend_from_lines(prepared, "inference")
    rows = submission_rows(recs)
    path = artefact_path(spark, "inference", "submission", _stamp())
    csv_sink(rows, path)
    return spark.read.schema("user_id bigint, product_id string").option("header", True).csv(path)


def input_contract_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from quarry.operators.contracts import contract_report

    tables = {
        "products": (load_table(spark, data_dir, "products"), PRODUCT_COLUMNS),
        "product_updates": (load_table(spark, data_dir, "product_updates"), PRODUCT_COLUMNS),
        "transactions": (load_table(spark, data_dir, "transactions"), TRANSACTION_COLUMNS),
        "transaction_updates": (load_table(spark, data_dir, "transaction_updates"), TRANSACTION_COLUMNS),
    }
    return contract_report(spark, tables)


def transaction_type_narrowing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from quarry.operators.cleaning import narrow_types

    return narrow_types(load_table(spark, data_dir, "transactions"))
