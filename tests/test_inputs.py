"""Inputs as they are stored: missing and renamed columns, extra ones, and files replaced between two calls."""

import pytest
from pyspark.sql import functions as F

from quarry.operators.contracts import ContractError
from quarry.plans import baskets, churn
from quarry.sources.schemas import TABLE_SCHEMAS


@pytest.fixture()
def shop(spark, sf001, tmp_path):
    """Catalogue and order lines, with a column of the catalogue missing and one renamed."""
    for name in ("products", "product_updates", "transactions", "transaction_updates"):
        table = spark.read.parquet(f"{sf001}/{name}.parquet").limit(50)
        if name == "products":
            table = table.drop("department_id").withColumnRenamed("product_id", "Product_ID")
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_missing_columns_are_reported_and_stop_the_job(spark, shop):
    report = {r.table_name: r for r in baskets.input_contract_check_job(spark, shop).collect()}
    assert report["products"].missing_columns == ["department_id", "product_id"] and not report["products"].ok
    assert report["transactions"].ok
    with pytest.raises(ContractError):
        baskets.basket_data_prep_job(spark, shop)


def test_null_profile_lists_stored_columns(spark, sf001, tmp_path):
    for name in TABLE_SCHEMAS:
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(3).withColumn("note", F.lit(None).cast("string")).write.parquet(f"{tmp_path}/{name}.parquet")
    rows = churn.table_null_profile_job(spark, str(tmp_path)).filter("column_name = 'note'").collect()
    assert {r.table_name for r in rows} == set(TABLE_SCHEMAS) and all(r.null_count == r.row_count for r in rows)


def test_a_replaced_file_gives_a_new_result(spark, sf001, tmp_path):
    customers = spark.read.parquet(f"{sf001}/telecom_users.parquet")
    path = f"{tmp_path}/telecom_users.parquet"
    sizes = []
    for share in (customers, customers.filter("tenure > 30")):
        share.write.mode("overwrite").parquet(path)
        sizes.append((churn.stratified_split_job(spark, str(tmp_path)).count(), churn.churn_features_job(spark, str(tmp_path)).count()))
    assert sizes[0][0] == sizes[0][1] > sizes[1][0] == sizes[1][1]


def test_forests_are_repeatable(spark, sf001):
    seen = []
    for partitions in ("4", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            train, test = churn.split_features(churn._features(spark, sf001))
            scores = churn._scored(churn.random_forest_model(train, trees=5), test)
            seen.append({r.customerID: r.probability for r in scores.collect()})
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert seen[0] == seen[1]


def test_quartiles_of_a_column_with_two_values(spark):
    from quarry.operators.profiling import describe_numeric

    rows = spark.range(101).select(F.when(F.col("id") < 75, 0).otherwise(1).alias("flag"))
    found = describe_numeric(rows, ["flag"]).first()
    assert (found["q25"], found["q50"], found["q75"]) == (0.0, 0.0, 1.0)
