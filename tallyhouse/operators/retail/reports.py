"""Customer and product reports that supplement the ten retail queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    collect_list,
    isnotnull,
    log,
    max_by,
    posexplode,
    sort_array,
    struct,
)

from tallyhouse.functions.contacts import email_address
from tallyhouse.operators.linalg.centrality import column_centrality
from tallyhouse.operators.linalg.cooccurrence import top_cooccurring_items
from tallyhouse.operators.linalg.lines import fit_lines
from tallyhouse.operators.retail.star import StarSchema, line_revenue
from tallyhouse.operators.retail.star_questions import top_k_by_expenditure
from tallyhouse.operators.skew import materialize_dimension, lookup_join


def rank_top_spenders(sales: DataFrame, k: int = 100) -> DataFrame:
    """Rank the top ``k`` customers by spend at list price, directly from cleaned sales.

    Ranks start at 1. Only list prices are needed, so invoice ids and the customer dimension are
    not built.
    """
    prices = sales.groupBy("stock_code").agg(F.max("price").alias("unit_price"))
    priced_sales = lookup_join(
        sales, materialize_dimension(prices), "stock_code", spread_by="src_pos"
    )
    by_customer = priced_sales.groupBy(col("customer_id").alias("id"))
    top_spenders = top_k_by_expenditure(
        by_customer.agg(F.sum(line_revenue()).alias("total_expenditure")), k
    )
    # At most k rows remain, so it is safe to rank them in a single array.
    entry = struct(-col("total_expenditure"), "id", "total_expenditure")
    ranking = top_spenders.agg(sort_array(collect_list(entry)).alias("ranking"))
    return ranking.select(posexplode("ranking").alias("index", "spender")).select(
        (col("index") + 1).alias("position"),
        col("spender.id").alias("customer_id"),
        email_address(col("spender.id")).alias("email"),
        "spender.total_expenditure",
    )


def compute_repricing_gap(sales: DataFrame) -> DataFrame:
    """Compute how much each product's revenue at its maximum price overstates actual revenue."""
    revenue = sales.groupBy(col("stock_code").alias("code")).agg(
        F.max("price").alias("unit_price"),
        F.sum(col("quantity") * col("price")).alias("paid_revenue"),
        (F.sum("quantity") * F.max("price")).alias("listed_revenue"),
    )
    return revenue.withColumn("gap", col("listed_revenue") - col("paid_revenue"))


def estimate_price_elasticity(sales: DataFrame, minimum_lines: int = 10) -> DataFrame:
    """Estimate each product's price ``elasticity``: the slope of log quantity on log price paid.

    Products with fewer than ``minimum_lines`` lines or only one distinct price are excluded.
    """
    fits = fit_lines(sales, ["stock_code"], log("price"), log("quantity"))
    valid_fits = fits.where((col("points") >= minimum_lines) & isnotnull("slope"))
    return valid_fits.toDF("code", "line_count", "intercept", "elasticity")


def find_top_copurchases(sales: DataFrame, k: int = 5) -> DataFrame:
    """For each product, find the ``k`` others that most often appear on the same invoice."""
    copurchases = top_cooccurring_items(sales, "invoice_no", "stock_code", k)
    return copurchases.toDF("code", "position", "other_code", "shared_invoices")


def compute_product_centrality(invoice: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute product centrality, which is high when buyers also buy other high-scoring products."""
    scores = column_centrality(invoice, "customer_id", "product_code", iterations)
    return scores.withColumnRenamed("links", "buyers")


def get_latest_purchase_per_customer(star: StarSchema) -> DataFrame:
    """Return each customer's latest dated line, or nulls if none, breaking ties by lowest id."""
    dated_lines = star.invoice.where(isnotnull("invoice_date"))
    line = struct(col("id").alias("invoice_id"), "invoice_date", "product_code")
    recency_key = struct("invoice_date", bitwise_not("id"))
    latest = dated_lines.groupBy("customer_id").agg(
        max_by(line, recency_key).alias("line")
    )
    products = star.product.select(col("code").alias("product_code"), "description")
    lines = latest.select("customer_id", "line.*")
    enriched_lines = lookup_join(
        lines, products, "product_code", "invoice_id", "left", count_on=dated_lines
    )
    customers = star.customer.select(col("id").alias("customer_id"), "email")
    return customers.join(enriched_lines, "customer_id", "left").select(
        "customer_id",
        "email",
        "invoice_id",
        "invoice_date",
        "product_code",
        "description",
    )
