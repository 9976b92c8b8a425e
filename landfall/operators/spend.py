"""Spend reports over transactions and customers.

Transactions are grouped before they meet customers wherever the result allows it: the
join then sees one row per (customer, month) instead of every transaction, so a customer
holding a large share of all rows is folded by the map-side partial aggregate before any
shuffle, and the join carries no hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.dates import month_start
from landfall.functions.text import full_name, trim_unicode
from landfall.operators.cleaning import clean_label, transaction_type_code
from landfall.operators.joins import broadcast_if_bounded
from landfall.operators.ranking import ntile_of_rank, top_fraction_count, with_rank

# Ranked money sums are accumulated as exact decimals, so the order in which partial sums
# meet cannot change a value, and a rank computed twice is the same rank. What a decimal
# can't hold (from 1e18 on, or past the tenth decimal place) is summed beside them as doubles.
EXACT_MONEY = "decimal(28,10)"

BUCKETS = 20  # "top 5%" is the first of twenty equal-count buckets


def exact_sum(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    held = F.coalesce(c.try_cast(EXACT_MONEY), F.lit(0).cast(EXACT_MONEY))
    return F.sum(F.when(c.isNotNull(), held)).cast("double") + F.sum(c - held.cast("double"))


def customer_names(customers: DataFrame) -> DataFrame:
    """customer_id and full_name of every customer row; repeated rows are kept."""
    return customers.select(
        "customer_id", full_name("first_name", "last_name").alias("full_name")
    )


def monthly_spend(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Total and mean amount per (customer_id, full_name, month_date).

    Each transaction pairs with every customer row of exactly the same id; a transaction
    without a customer keeps a null name and still counts.
    """
    per_month = transactions.groupBy(
        "customer_id", month_start("transaction_dttm").alias("month_date")
    ).agg(F.sum("amount").alias("_total"), F.count(F.lit(1)).alias("_rows"))
    return with_names(per_month, customers)


def with_names(per_month: DataFrame, customers: DataFrame) -> DataFrame:
    """The monthly report from ``_total`` and ``_rows`` of each (customer_id, month_date)."""
    names = broadcast_if_bounded(customer_names(customers))
    joined = per_month.join(names, "customer_id", "left")
    return (
        joined.groupBy("customer_id", "full_name", "month_date")
        .agg(F.sum("_total").alias("total_monthly_spend"), F.sum("_rows").alias("_rows"))
        .select(
            "customer_id",
            "full_name",
            "month_date",
            "total_monthly_spend",
            (F.col("total_monthly_spend") / F.col("_rows")).alias("avg_transaction_amount"),
        )
    )


def lifetime_value(transactions: DataFrame) -> DataFrame:
    """Sum of amount and row count per customer_id (orphan ids included)."""
    return transactions.groupBy("customer_id").agg(
        exact_sum("amount").alias("lifetime_value"),
        F.count(F.lit(1)).alias("transactions"),
    )


def ltv_ventiles(transactions: DataFrame) -> DataFrame:
    """Every customer ranked by lifetime value (descending, then id) and its ventile."""
    ltv = lifetime_value(transactions).select("customer_id", "lifetime_value")
    ranked = with_rank(
        ltv,
        [F.col("lifetime_value").desc(), F.col("customer_id").asc()],
        size_col="_n",
    )
    return ranked.select(
        "customer_id",
        "lifetime_value",
        F.col("rank").cast("bigint").alias("rank"),
        ntile_of_rank(F.col("rank"), F.col("_n"), BUCKETS).alias("ventile"),
    )


def top_customers_sql(transactions: str) -> str:
    """SQL for the first ceil(n / 20) of n customers by lifetime value, then id.

    ``transactions`` is a table as SQL names it, so that a view over this text follows the
    table. Customers are counted in narrow steps of value, whose running totals tell where the
    cut falls; only customers down to that step are numbered, each step by itself.
    """
    held = f"coalesce(try_cast(amount AS {EXACT_MONEY}), 0)"
    return f"""
    WITH spent AS (
      SELECT customer_id,
        CAST(sum(CASE WHEN amount IS NOT NULL THEN {held} END) AS double)
          + sum(amount - CAST({held} AS double)) AS lifetime_value
      FROM {transactions} GROUP BY customer_id
    ), stepped AS (
      SELECT *, floor(sign(lifetime_value) * ln(1 + abs(lifetime_value)) * 1000) AS step FROM spent
    ), steps AS (
      SELECT step AS of_step, sum(count(*)) OVER (ORDER BY step DESC) - count(*) AS before,
        ceil(sum(count(*)) OVER () / {BUCKETS}) AS wanted
      FROM stepped GROUP BY step
    ), numbered AS (
      SELECT customer_id, lifetime_value, wanted,
        before + row_number() OVER (PARTITION BY step ORDER BY lifetime_value DESC, customer_id) AS place
      FROM stepped JOIN steps ON step <=> of_step WHERE before < wanted
    )
    SELECT customer_id, lifetime_value FROM numbered WHERE place <= wanted"""


def top_customers_monthly(transactions: DataFrame) -> DataFrame:
    """Per month, the first ceil(n / 20) of its n customers by that month's spend."""
    monthly = transactions.groupBy(
        month_start("transaction_dttm").alias("month_date"), "customer_id"
    ).agg(exact_sum("amount").alias("monthly_total"))
    ranked = with_rank(
        monthly,
        [F.col("monthly_total").desc(), F.col("customer_id").asc()],
        groups=["month_date"],
        size_col="_n",
    )
    return ranked.filter(F.col("rank") <= top_fraction_count(F.col("_n"), BUCKETS)).select(
        "month_date", "customer_id", "monthly_total", F.col("rank").cast("bigint")
    )


def transactions_with_customer(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Each transaction with the full name and city of every customer row of its id.

    A transaction whose id matches no customer appears once with nulls. The customer side is
    broadcast when its size is proven small; otherwise adaptive execution splits the
    partitions of hot customer ids.
    """
    side = broadcast_if_bounded(
        customers.select(
            "customer_id", full_name("first_name", "last_name").alias("full_name"), "city"
        )
    )
    return transactions.select(
        "transaction_id", "customer_id", "transaction_dttm", "amount"
    ).join(side, "customer_id", "left").select(
        "transaction_id", "customer_id", "transaction_dttm", "amount", "full_name", "city"
    )


def orphan_transactions(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer_id that no customer row carries: count, total, first and last time."""
    per_id = transactions.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").alias("total_amount"),
        F.min("transaction_dttm").alias("first_ts"),
        F.max("transaction_dttm").alias("last_ts"),
    )
    known = customers.select("customer_id")
    return per_id.join(known, "customer_id", "left_anti")


def customers_without_transactions(
    customers: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Customer ids that no transaction carries, with their row count and first start."""
    per_id = customers.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("customer_rows"),
        F.min("valid_from_dttm").alias("first_valid_from"),
    )
    active = transactions.select("customer_id").distinct()
    return per_id.join(active, "customer_id", "left_anti")


def monthly_spend_by_type(transactions: DataFrame) -> DataFrame:
    return transactions.groupBy(
        month_start("transaction_dttm").alias("month_date"),
        transaction_type_code("transaction_type").alias("transaction_type"),
    ).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").alias("total_amount"),
        F.avg("amount").alias("avg_amount"),
    )


def monthly_spend_by_category(transactions: DataFrame) -> DataFrame:
    return transactions.groupBy(
        month_start("transaction_dttm").alias("month_date"),
        clean_label("category").alias("category"),
    ).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").alias("total_amount"),
        F.countDistinct("customer_id").alias("customers"),
    )


def monthly_spend_by_city(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Spend per (month, customer city); pairs as in transactions_with_customer."""
    per_month = transactions.groupBy(
        "customer_id", month_start("transaction_dttm").alias("month_date")
    ).agg(F.sum("amount").alias("_total"), F.count(F.lit(1)).alias("_rows"))
    cities = broadcast_if_bounded(
        customers.select("customer_id", trim_unicode("city").alias("city"))
    )
    return (
        per_month.join(cities, "customer_id", "left")
        .groupBy("month_date", "city")
        .agg(
            F.sum("_rows").cast("bigint").alias("pairs"),
            F.sum("_total").alias("total_amount"),
        )
    )


def merchant_spend_ranking(transactions: DataFrame, k: int = 100) -> DataFrame:
    """The k merchants with the largest total spend, by cleaned merchant name."""
    merchants = (
        transactions.select(
            clean_label("merchant_name").alias("merchant"), "amount", "customer_id"
        )
        .filter(F.col("merchant").isNotNull())
        .groupBy("merchant")
        .agg(
            F.sum("amount").alias("total_amount"),
            F.count(F.lit(1)).alias("transactions"),
            F.countDistinct("customer_id").alias("customers"),
        )
    )
    # A top-k report: each task keeps its best k rows and only those meet in the last task,
    # so the window below numbers at most k rows.
    top = merchants.orderBy(F.col("total_amount").desc(), F.col("merchant").asc()).limit(k)
    order = Window.orderBy(F.col("total_amount").desc(), F.col("merchant").asc())
    return top.select(
        "merchant",
        "total_amount",
        "transactions",
        "customers",
        F.row_number().over(order).cast("bigint").alias("rank"),
    )


def customer_activity_summary(transactions: DataFrame) -> DataFrame:
    return transactions.groupBy("customer_id").agg(
        F.min("transaction_dttm").alias("first_ts"),
        F.max("transaction_dttm").alias("last_ts"),
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").alias("total_amount"),
        F.countDistinct(month_start("transaction_dttm")).alias("active_months"),
    )


def monthly_totals(transactions: DataFrame) -> DataFrame:
    return transactions.groupBy(month_start("transaction_dttm").alias("month_date")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").alias("total_amount"),
        F.avg("amount").alias("avg_amount"),
        F.countDistinct("customer_id").alias("active_customers"),
    )


def transaction_type_codes(transactions: DataFrame) -> DataFrame:
    """Every raw transaction type (null included) with its code and frequency."""
    return (
        transactions.groupBy(F.col("transaction_type").alias("raw_type"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("raw_type", transaction_type_code("raw_type").alias("code"), "rows")
    )


LTV_PERCENTILES = (0.5, 0.9, 0.95, 0.99)


def approx_ltv_percentiles(
    transactions: DataFrame, accuracy: int = 100_000
) -> DataFrame:
    """Approximate lifetime-value percentiles from mergeable quantile sketches.

    The relative rank error is about 1 / accuracy, so the default stays well inside a
    thousandth of the customer count, with no global sort.
    """
    ltv = lifetime_value(transactions)
    ps = list(LTV_PERCENTILES)
    values = ltv.agg(
        F.percentile_approx("lifetime_value", ps, accuracy).alias("_v")
    )
    return values.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(p).alias("p"), F.col("_v")[i].alias("value"))
                    for i, p in enumerate(ps)
                ]
            )
        )
    )


def approx_monthly_active_customers(
    transactions: DataFrame, relative_sd: float = 0.01
) -> DataFrame:
    """Exact transaction count and a HyperLogLog++ estimate of distinct customers per month."""
    return transactions.groupBy(month_start("transaction_dttm").alias("month_date")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.approx_count_distinct("customer_id", relative_sd).alias("active_customers"),
    )


def monthly_retention(transactions: DataFrame) -> DataFrame:
    """Per active month: active, new, retained, returning and churned customers.

    A customer active in a month is new when it was never active before, retained when it
    was active in the calendar month just before, and returning otherwise. A customer
    active in the month before but not in this one has churned. Only months with at least
    one active customer are reported, so active = new + retained + returning.

    The window sees one row per (customer, month) after a map-side partial aggregate, so a
    customer holding a large share of all transactions brings at most one row per month to
    its window partition.
    """
    active = transactions.select(
        "customer_id", month_start("transaction_dttm").alias("month_date")
    ).distinct()
    by_customer = Window.partitionBy("customer_id").orderBy("month_date")
    marked = active.select(
        "month_date",
        F.lag("month_date").over(by_customer).alias("_prev"),
        F.lead("month_date").over(by_customer).alias("_next"),
    )
    one_month_before = F.add_months(F.col("month_date"), -1)
    one_month_after = F.add_months(F.col("month_date"), 1)
    gone_next_month = F.col("month_date").isNotNull() & (
        F.col("_next").isNull() | (F.col("_next") != one_month_after)
    )

    def flag(condition: Column) -> Column:
        return F.when(condition, 1).otherwise(0)

    # Each (customer, month) counts toward its own month and, when the customer is absent
    # the month after, once more as a churn in that next month.
    counts = F.array(
        F.struct(
            F.col("month_date").alias("month_date"),
            F.lit(1).alias("active"),
            flag(F.col("_prev").isNull()).alias("new"),
            flag(F.col("_prev") == one_month_before).alias("retained"),
            flag(F.col("_prev") < one_month_before).alias("returning"),
            F.lit(0).alias("churned"),
        ),
        F.struct(
            one_month_after.alias("month_date"),
            F.lit(0).alias("active"),
            F.lit(0).alias("new"),
            F.lit(0).alias("retained"),
            F.lit(0).alias("returning"),
            flag(gone_next_month).alias("churned"),
        ),
    )
    per_month = (
        marked.select(F.inline(counts))
        .groupBy("month_date")
        .agg(
            *[
                F.sum(c).cast("bigint").alias(f"{c}_customers")
                for c in ("active", "new", "retained", "returning", "churned")
            ]
        )
    )
    return per_month.filter(F.col("active_customers") > 0)


def recurring_payments(transactions: DataFrame, min_months: int = 3) -> DataFrame:
    """Payments of a customer to a merchant in at least ``min_months`` months without a break.

    Each longest unbroken series of months is one row. Transactions are summed per month first, so
    that the windows see at most one row for each month of a customer and merchant.
    """
    paid = transactions.dropna(subset=["merchant_name"]).groupBy(
        "customer_id", clean_label("merchant_name").alias("merchant"), month_start("transaction_dttm").alias("month")
    ).agg(F.count("*").alias("_rows"), exact_sum("amount").alias("_amount"))
    in_order = F.row_number().over(Window.partitionBy("customer_id", "merchant").orderBy("month"))
    # Months in a row have one month in common that lies as far back as their number.
    series = paid.withColumn("_before", F.add_months("month", -in_order))
    return series.groupBy("customer_id", "merchant", "_before").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.count("*").alias("months"),
        F.sum("_rows").alias("transactions"), exact_sum("_amount").alias("total_amount"),
    ).filter(F.col("months") >= min_months).drop("_before")
