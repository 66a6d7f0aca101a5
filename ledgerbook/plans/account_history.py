"""One history per account from versions that may overlap.

The bounds of an account's versions cut time into spans on which the same
versions are valid. Each span takes the state of the version that began last.
Neighbouring spans with one state are then joined. The work grows with the
versions, not with the days they cover.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STATE = ("account_number", "char_type", "currency_rk", "currency_code")


def account_periods(accounts: DataFrame) -> DataFrame:
    """(account_rk, valid_from, valid_to, period_no, state): the longest runs of days with one state.

    Periods of an account never overlap; days that no version covers lie in none.
    Versions that end before they start count for nothing."""
    versions = accounts.where("data_actual_date <= data_actual_end_date").select(
        "account_rk", F.col("data_actual_date").alias("_start"), F.col("data_actual_end_date").alias("_end"), F.struct(*STATE).alias("state"))
    bounds = versions.select("account_rk", F.explode(F.array("_start", F.date_add("_end", 1))).alias("valid_from")).distinct()
    by_day = Window.partitionBy("account_rk").orderBy("valid_from")
    spans = bounds.withColumn("valid_to", F.date_sub(F.lead("valid_from").over(by_day), 1))
    held = spans.join(versions, "account_rk").where("_start <= valid_from and valid_from <= _end")
    states = held.groupBy("account_rk", "valid_from", "valid_to").agg(F.max_by("state", "_start").alias("state"))
    goes_on = (F.lag("valid_to").over(by_day) == F.date_sub("valid_from", 1)) & F.lag("state").over(by_day).eqNullSafe(F.col("state"))
    runs = states.withColumn("_new", F.when(goes_on, 0).otherwise(1)).withColumn("period_no", F.sum("_new").over(by_day).cast("int"))
    periods = runs.groupBy("account_rk", "period_no").agg(
        F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to"), F.first("state").alias("state"))
    return periods.select("account_rk", "valid_from", "valid_to", "period_no", "state.*")
