"""Customer accounts that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import MONEY
from tillbook.operators.model import FACT_ORDERS_SQL

# White space around an address, in the notation that Spark and DuckDB share.
OUTER_BLANKS = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def duplicate_customer_accounts(users: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Emails that several accounts share, with the accounts' ids, orders and spend.

    Addresses are compared in lower case and without surrounding white space;
    missing and blank ones match nothing. Orders are summed per user before
    they meet the accounts, so a customer with very many orders is one row.
    """
    email = F.lower(F.regexp_replace("email", OUTER_BLANKS, ""))
    accounts = users.select("user_id", email.alias("email")).where("email <> ''")
    shared = accounts.groupBy("email").agg(F.count(F.lit(1)).alias("accounts")).where("accounts > 1")
    bought = fact_orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("spend"))
    return (
        accounts.join(shared.select("email"), "email", "left_semi")
        .join(bought, "user_id", "left")
        .groupBy("email")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.sort_array(F.collect_list("user_id")).alias("user_ids"),
            F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
            F.coalesce(F.sum("spend"), F.lit(0)).cast(MONEY).alias("spend"),
        )
    )


# DuckDB statement over the raw tables that states the result.
DUPLICATE_CUSTOMER_ACCOUNTS_SQL = f"""WITH u AS (
  SELECT user_id, lower(regexp_replace(email, '{OUTER_BLANKS}', '', 'g')) AS email FROM users),
o AS (SELECT user_id, count(*) AS orders, sum(total_amount) AS spend FROM ({FACT_ORDERS_SQL}) GROUP BY user_id)
SELECT email, count(*) AS accounts, list(u.user_id ORDER BY u.user_id) AS user_ids,
       CAST(coalesce(sum(orders), 0) AS BIGINT) AS orders, CAST(coalesce(sum(spend), 0) AS DECIMAL(18,2)) AS spend
FROM u LEFT JOIN o ON o.user_id = u.user_id WHERE email <> '' GROUP BY email HAVING count(*) > 1"""
