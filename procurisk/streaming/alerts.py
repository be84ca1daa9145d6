"""Alerts on orders that turn late between two deliveries of order files."""

from __future__ import annotations

from collections.abc import Iterator
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from procurisk.streaming.orders import STATE_CONF

ARRIVAL = ("arrival_id long, file_no int, po_id string, supplier_id string, delay_days int, "
           "total_value_usd decimal(18,2), on_time_delivery string")
ARRIVAL_COLUMNS = [column.split()[0] for column in ARRIVAL.split(", ")]
ALERT = ("arrival_id long, file_no int, po_id string, supplier_id string, delay_days int, "
         "total_value_usd decimal(18,2), previous_flag string, previous_file_no int")
LAST_VERSION = "flag string, file_no int"


def late_turns(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Versions of one order that are late after one that was not; the last version is kept for the next batch."""
    # Most orders have a version or two, for which sorting plain tuples takes far less than a data frame's methods.
    rows = sorted((row for batch in batches for row in zip(*[batch[c].tolist() for c in ARRIVAL_COLUMNS])), key=itemgetter(0))
    seen, alerts = state.getOption, []
    for row in rows:
        flag = row[6] if isinstance(row[6], str) else None
        if seen is not None and flag == "N" and seen[0] != "N":
            alerts.append((*row[:6], *seen))
        seen = flag, int(row[1])
    state.update(seen)
    if alerts:
        found = pd.DataFrame(alerts, columns=[*ARRIVAL_COLUMNS[:6], "previous_flag", "previous_file_no"], dtype=object)
        yield found.astype({"arrival_id": "int64", "file_no": "int32", "delay_days": "Int32", "previous_file_no": "int32"})


def late_turn_alerts_stream(spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Append an alert for every order version that is late after one that was not; returns all alerts.

    Files in ``source`` follow each other in order of arrival.  The last version of every order
    is checkpointed state, and the file sink writes each batch once, so a job that is
    started again goes on where it stopped.
    """
    for k, v in STATE_CONF.items():
        spark.conf.set(k, v)
    reader = spark.readStream.schema(ARRIVAL)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    alerts = reader.parquet(source).groupBy("po_id").applyInPandasWithState(
        late_turns, ALERT, LAST_VERSION, "append", GroupStateTimeout.NoTimeout)
    (alerts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
     .trigger(availableNow=True).start(table_dir).awaitTermination())
    return spark.read.schema(ALERT).parquet(table_dir)
