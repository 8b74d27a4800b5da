"""The game's purchase reports on a few hand-made purchases."""

from pyspark.sql import functions as F

from ledgerlens.plans import game


def test_purchases_are_computed_once_for_all_tables(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    players = spark.createDataFrame([(1, "elf", True), (2, "orc", False)], "player_id long, race string, payer boolean")
    items = spark.createDataFrame([(7, "sword")], "item_id long, name string")
    purchases = spark.createDataFrame([(1, 7, 2.5), (1, 7, 0.0), (9, 7, 4.0)], "player_id long, item_id long, amount double")
    report = game.purchase_report(spark, players, purchases.mapInArrow(counted, purchases.schema), items, str(tmp_path))
    assert report.where(F.col("dimension") == "all").select("players", "buyers", "purchases", "amount").first() == (2, 1, 2, 2.5)
    assert spark.table("game_purchase_quarantine").count() == 1
    assert read.value == 3
