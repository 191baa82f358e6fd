"""Reports on the customer ledger: which payments settle which charges, and monthly account statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import month_start
from ledgerline.operators.asof import match_nearest
from ledgerline.operators.running import running_sum_within
from ledgerline.plans.common import distinct_transactions
from ledgerline.session import stored
from ledgerline.sources import Tables


def payment_allocation(t: Tables) -> DataFrame:
    """Each charge beside the payments that settle it, and how much of it each pays.

    Both are lined up cent by cent, oldest first: a charge fills the stretch
    from the sum of the customer's earlier charges to that sum with its own
    amount, and so does a payment.  Where two stretches overlap, either the
    charge ends inside the payment or the payment inside the charge, so every
    overlap is found by looking up one of the two ends, without comparing all
    pairs.  Money left over on either side gives no row.
    """
    rows = distinct_transactions(t, "customer_id", "transaction_date", "transaction_amount") \
        .where("customer_id is not null and transaction_amount <> 0") \
        .select("customer_transaction_id", "customer_id", "transaction_date",
                (F.col("transaction_amount") > 0).alias("is_charge"), F.abs("transaction_amount").alias("amount"))
    stretches = stored(running_sum_within(
        rows, ["customer_id", "is_charge"], "transaction_date", ["customer_transaction_id"], "amount", "upto", null_keys=False)
        .select("customer_transaction_id", "customer_id", "is_charge", "amount", "upto"), "payment-stretches")
    charges, payments = stretches.where("is_charge").drop("is_charge"), stretches.where("not is_charge").drop("is_charge")
    charge, payment = (lambda c: F.col(f"left.{c}")), (lambda c: F.col(f"match.{c}"))
    shared = F.least(charge("upto"), payment("upto")) - F.greatest(charge("upto") - charge("amount"), payment("upto") - payment("amount"))
    return match_nearest(charges, payments, "customer_id", "upto", later=True, both=True).where("left is not null and match is not null").select(
        charge("customer_transaction_id").alias("charge_id"), payment("customer_transaction_id").alias("payment_id"),
        charge("customer_id").alias("customer_id"), shared.cast("decimal(18,2)").alias("amount")).where("amount > 0")


def customer_statements(t: Tables) -> DataFrame:
    """The monthly statement of every account: opening balance, charges, payments, closing balance.

    Transactions belong to the account that the customer is billed to, or to
    the customer itself if it is unknown.  Every month from the account's first
    transaction to the newest month in the table has a row.
    """
    amount = F.col("transaction_amount")
    monthly = distinct_transactions(t, "customer_id", "transaction_date", "transaction_amount").groupBy(
        "customer_id", month_start(F.col("transaction_date")).alias("month_start")).agg(
        F.sum(F.when(amount > 0, amount)).alias("charges"), F.sum(F.when(amount < 0, -amount)).alias("payments"))
    customers = t.customers.select("customer_id", "bill_to_customer_id")
    zero = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,2)").alias(c)
    booked = monthly.join(customers, "customer_id", "left").groupBy(
        F.coalesce("bill_to_customer_id", "customer_id").alias("account_id"), "month_start").agg(zero("charges"), zero("payments"))
    newest = t.customer_transactions.agg(month_start(F.max("transaction_date"))).scalar()
    months = booked.groupBy("account_id").agg(F.min("month_start").alias("first")).select(
        "account_id", F.explode(F.sequence("first", newest, F.expr("interval 1 month"))).alias("month_start"))
    value = lambda c: F.coalesce(c, F.lit(0)).cast("decimal(38,2)").alias(c)
    rows = months.join(booked, ["account_id", "month_start"], "left").select("account_id", "month_start", value("charges"), value("payments"))
    upto = Window.partitionBy("account_id").orderBy("month_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("closing_balance", F.sum(F.col("charges") - F.col("payments")).over(upto).cast("decimal(38,2)"))
    names = t.customers.select(F.col("customer_id").alias("account_id"), F.col("customer_name").alias("account_name"))
    return rows.join(names, "account_id", "left").select(
        "account_id", "month_start", "account_name",
        (F.col("closing_balance") - F.col("charges") + F.col("payments")).cast("decimal(38,2)").alias("opening_balance"),
        "charges", "payments", "closing_balance")
