"""Long legacy logs, values out of range, and per-topic streams that resume."""

from __future__ import annotations

import datetime

from candleflow.operators import ledger
from candleflow.plans import polls


def test_a_day_of_one_second_ids_imports(spark):
    # Made-up logs: a full day of ids, and lists that are not quite lists.
    name = "logs/BTCUSD_1_2024-06-01.txt"
    bodies = ["[" + ", ".join(map(str, range(86_400))) + "]\n", "[1, , 2]", "[1 2]", "[", "1]", "[-5]"]
    logs = spark.createDataFrame([(name, body) for body in bodies], "file_name STRING, body STRING")
    found, _, bad = ledger.import_legacy_ledger(logs)
    assert found.count() == 86_401 and bad.count() == 4


def test_only_unreadable_logs_give_an_empty_ledger(spark, tmp_path):
    spark.createDataFrame([("logs/BTCUSD_1_2024-06-01.txt", "None")], "file_name STRING, body STRING").write.parquet(f"{tmp_path}/legacy_logs.parquet")
    assert polls.import_legacy_ledger(spark, str(tmp_path), f"{tmp_path}/out").collect() == []
