import os

from pyspark.sql import functions as F

from tickflow.llm.staging import settled, staged
from tickflow.plans.runtime import shared_dir


def test_settled_rows_leave_no_other_table(spark):
    runs = os.path.join(shared_dir(spark), "runs")
    before = set(os.listdir(runs)) if os.path.isdir(runs) else set()
    kept = staged(spark.range(10), "kept")
    rows = settled(lambda: staged(staged(kept, "one").where("id > 3"), "two").groupBy().agg(F.sum("id").alias("n")), "sum")
    assert rows.first().n == 39 and kept.count() == 10
    assert sorted(name.split("-")[0] for name in set(os.listdir(runs)) - before) == ["kept", "sum"]
