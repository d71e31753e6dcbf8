"""Made-up order messages in files that a stream reads one by one."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

START = dt.datetime(2024, 5, 6, tzinfo=dt.timezone.utc)


def add_batches(folder, batches):
    """Write each batch of ``(seconds, value)`` as one file; files are read in this order."""
    os.makedirs(folder, exist_ok=True)
    done = len(os.listdir(folder))
    for n, batch in enumerate(batches, done):
        rows = [{"key": None, "value": value.encode(), "topic": "shop-orders", "partition": 0, "offset": 1000 * n + i,
                 "timestamp": START + dt.timedelta(seconds=s), "timestampType": 0} for i, (s, value) in enumerate(batch)]
        types = [("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
                 ("offset", pa.int64()), ("timestamp", pa.timestamp("us", "UTC")), ("timestampType", pa.int32())]
        pq.write_table(pa.Table.from_pylist(rows, pa.schema(types)), f"{folder}/{n:04}.parquet")
        os.utime(f"{folder}/{n:04}.parquet", (10 ** 9 + n, 10 ** 9 + n))


def order(i, region="TW"):
    return json.dumps({"itemid": i, "count": 2, "timestamp": 1714953600, "price": 1.5, "orderid": i, "shopid": 1,
                       "region": region})
