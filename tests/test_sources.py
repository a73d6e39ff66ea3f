"""The quote source with its offline file transport, and the landing that makes
capture idempotent.  The documents are made up for these tests."""

import os

from barflow import queries


def test_tasks_of_a_stream_grow_with_the_stored_table(spark, scratch, capsys):
    cores = spark.sparkContext.defaultParallelism
    spark.range(0, 1000, 1, 1).selectExpr("cast(id AS string) AS key").write.parquet(f"{scratch}/one/market_topic.parquet")
    spark.range(0, 1000, 1, 2 * cores).selectExpr("cast(id AS string) AS key").write.parquet(f"{scratch}/many/market_topic.parquet")
    queries._stream(spark, f"{scratch}/one").explain(True)
    assert f"Repartition {cores}, true" in capsys.readouterr().out
    queries._stream(spark, f"{scratch}/many").explain(True)
    assert "Repartition" not in capsys.readouterr().out
