"""Analysis jobs over the staged customer and transaction tables.

Each job takes a session and the folder holding the tables and returns a DataFrame; none
collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.operators import spend
from landfall.session import fresh_dir, run_suffix, use_utc
from landfall.sources.lake import Lake
from landfall.sources.tables import read_table, table_path

MONTHLY_SPEND_COLUMNS = (
    "customer_id",
    "full_name",
    "month_date",
    "total_monthly_spend",
    "avg_transaction_amount",
)

MONTHLY_SPEND_TABLE = "customer_monthly_spend"

TOP_CUSTOMERS_VIEW = "top_5_percent_customers_ltv"


def _tx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staged_transactions")


def _cust(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staged_customers")


def write_monthly_spend(lake: Lake, report: DataFrame, table: str = MONTHLY_SPEND_TABLE) -> str:
    """Replace the month-partitioned report table.

    Rows are range-partitioned on (month, customer) and sorted, so each customer's rows sit
    together inside a month's files, and a busy month is spread over several tasks rather
    than hashed into one.
    """
    clustered = report.repartitionByRange("month_date", "customer_id").sortWithinPartitions(
        "month_date", "customer_id"
    )
    return lake.replace("analysis", table, clustered, partition_by=["month_date"])


def customer_monthly_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total and mean amount per customer, name and month, kept as a month-partitioned table."""
    lake = Lake(spark, fresh_dir(spark, "monthly-spend"), suffix=f"_{run_suffix()}")
    lake.create_layers()
    report = spend.monthly_spend(_tx(spark, tables_dir), _cust(spark, tables_dir))
    write_monthly_spend(lake, report)
    return lake.read("analysis", MONTHLY_SPEND_TABLE).select(*MONTHLY_SPEND_COLUMNS)


def customer_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend.lifetime_value(_tx(spark, tables_dir))


def ltv_ventiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend.ltv_ventiles(_tx(spark, tables_dir))


def publish_top_customers_view(lake: Lake, transactions: str) -> DataFrame:
    """Create the analysis view of the top twentieth of customers; return its rows.

    ``transactions`` is the table's name in SQL. The view keeps the statement, not rows or
    files, so every read ranks what that name holds then.
    """
    lake.publish("analysis", TOP_CUSTOMERS_VIEW, spend.top_customers_sql(transactions))
    return lake.read("analysis", TOP_CUSTOMERS_VIEW)


def top_customers_ltv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top twentieth of customers by lifetime value, published as a view."""
    use_utc(spark)
    lake = Lake(spark, fresh_dir(spark, "top-customers"), suffix=f"_{run_suffix()}")
    lake.create_layers()
    return publish_top_customers_view(lake, f"parquet.`{table_path(tables_dir, 'staged_transactions')}`")


def top_customers_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend.top_customers_monthly(_tx(spark, tables_dir))


def transactions_with_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend.transactions_with_customer(_tx(spark, tables_dir), _cust(spark, tables_dir))


def orphan_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend.orphan_transactions(_tx(spark, tables_dir), _cust(spark, tables_dir))


def customers_without_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend.customers_without_transactions(
        _cust(spark, tables_dir), _tx(spark, tables_dir)
    )


def monthly_spend_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend.monthly_spend_by_type(_tx(spark, tables_dir))


def monthly_spend_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend.monthly_spend_by_category(_tx(spark, tables_dir))


def monthly_spend_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend.monthly_spend_by_city(_tx(spark, tables_dir), _cust(spark, tables_dir))


def merchant_spend_ranking(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return spend.merchant_spend_ranking(_tx(spark, tables_dir), k)


def customer_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend.customer_activity_summary(_tx(spark, tables_dir))


def monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend.monthly_totals(_tx(spark, tables_dir))


def monthly_customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend.monthly_retention(_tx(spark, tables_dir))


def transaction_type_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend.transaction_type_codes(_tx(spark, tables_dir))


def approx_ltv_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend.approx_ltv_percentiles(_tx(spark, tables_dir))


def approx_monthly_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend.approx_monthly_active_customers(_tx(spark, tables_dir))


def monthly_spend_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly spend report as a DataFrame, without writing it."""
    return spend.monthly_spend(_tx(spark, tables_dir), _cust(spark, tables_dir)).select(
        *MONTHLY_SPEND_COLUMNS
    )


def recurring_payments(spark: SparkSession, tables_dir: str, min_months: int = 3) -> DataFrame:
    return spend.recurring_payments(_tx(spark, tables_dir), min_months)
