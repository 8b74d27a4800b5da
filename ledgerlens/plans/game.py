"""Purchases in a game: who buys, what they spend, and which items sell.

`players` has player_id, race and payer (boolean), one row per player. `purchases` has
player_id, item_id and amount, one row per purchase; player_id may be unknown. `items`
has item_id and name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import money
from ledgerlens.operators.relational import scalar_row
from ledgerlens.plans.refresh import run_folder, store_tables
from ledgerlens.session import written_once


def spending(players: DataFrame, purchases: DataFrame) -> DataFrame:
    """Players, payers, buyers and spending over all players, per race, and for payers
    against others. Purchases without a known player count nowhere."""
    bought = purchases.groupBy("player_id").agg(F.count(F.lit(1)).alias("n"), F.sum(money("amount")).alias("spent"))
    values = {"all": F.lit("all"), "race": F.col("race"), "payer": F.when(F.col("payer"), "yes").otherwise("no")}
    groups = F.array(*[F.struct(F.lit(name).alias("dimension"), value.alias("value")) for name, value in values.items()])
    per_group = players.join(bought, "player_id", "left").select("payer", "n", "spent", F.inline(groups)).groupBy(
        "dimension", "value").agg(
        F.count(F.lit(1)).alias("players"), F.count_if("payer").alias("payers"), F.count("n").alias("buyers"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("purchases"),
        F.coalesce(F.sum("spent"), F.lit(0)).cast("double").alias("amount"))
    return per_group.select(
        "dimension", "value", "players", "payers", (F.col("payers") / F.col("players")).alias("payer_share"), "buyers",
        "purchases", "amount", F.try_divide("amount", "purchases").alias("mean_purchase"),
        F.try_divide("purchases", "buyers").alias("purchases_per_buyer"),
        F.try_divide("amount", "buyers").alias("amount_per_buyer"))


def item_popularity(items: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per item, sold or not: purchases and buyers, and their shares of all. Purchases
    without an item are a row of their own; unknown items have no name."""
    total = scalar_row(purchases, n=F.count(F.lit(1)), buyers=F.count_distinct("player_id"))
    sold = purchases.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("player_id").alias("who"))
    n, who = (F.coalesce(name, F.lit(0)).cast("long") for name in ("n", "who"))
    return items.join(sold, "item_id", "full").select(
        "item_id", "name", n.alias("purchases"), F.try_divide(n, total["n"]).alias("share"), who.alias("buyers"),
        F.try_divide(who, total["buyers"]).alias("buyer_share"))


def purchase_report(spark: SparkSession, players: DataFrame, purchases: DataFrame, items: DataFrame,
                    out_dir: str | None = None) -> DataFrame:
    """Check the purchases and write the reports: purchases with amount 0, purchases of
    unknown players, spending, and item popularity. Returns the spending report.
    The purchases are stored first, as every table reads them."""
    purchases = written_once(purchases, "game-purchases")
    folder = run_folder(spark, out_dir, "game_purchases")
    free = purchases.agg(F.count(F.lit(1)).alias("purchases"), F.count_if(F.col("amount") == 0).alias("zero_amount"))
    store_tables(spark, {
        "game_zero_purchases": free.withColumn("share", F.try_divide("zero_amount", "purchases")),
        "game_purchase_quarantine": purchases.join(players, "player_id", "left_anti"),
        "game_purchase_report": spending(players, purchases),
        "game_item_popularity": item_popularity(items, purchases),
    }.items(), folder)
    return spark.read.parquet(f"{folder}/game_purchase_report")
