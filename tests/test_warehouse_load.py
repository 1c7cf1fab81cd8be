"""The incremental warehouse load: every line once, whatever stops in between. All order lines are made up."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F
from orderflow.sinks.tables import WriteError, write_batch
from orderflow.streaming.warehouse_load import load_batch

EU = "order_id,customer_name,order_date,country,region,product,quantity,price,item_total,total_amount\n"
US = "order_id,order_date,customer_name,country,region,product,quantity,price,item_total,total_amount,coupon_code\n"


def _line(order: int, product: str = "lamp") -> str:
    return f"{order},Ann,2024-01-0{order % 9 + 1},NR,North,{product},1,2.5,2.5,2.5\n"


def _land(root: str, name: str, text: str) -> None:
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as handle:
        handle.write(text)


def test_batches_must_fit_the_table(spark):
    table = f"batches_{uuid.uuid4().hex[:8]}"
    write_batch(spark.range(3), table, 7)
    write_batch(spark.range(2).withColumn("id", F.col("id").cast("int")), table, 8)
    with pytest.raises(WriteError, match="cannot hold"):
        write_batch(spark.range(1).withColumn("other", F.lit(1)), table, 9)
    assert spark.table(table).groupBy("load_batch").count().orderBy("load_batch").collect() == [(7, 3), (8, 2)]
