"""Alerts about large revisions, while export files stream in.

Every version of an estimate (its grain and export time) is kept in a history
table.  A version is compared with the one exported just before it, whatever
order they arrived in: a batch takes the whole history of the grains it
touches, and their alerts and current rows replace the earlier ones.  So a late
file is compared like any other and corrects the alert of the version after it.

A batch adds its versions under its own load and lists it last.  One that was
stopped part-way is repeated and gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from placestat.functions.rules import GRAIN
from placestat.operators.revisions import VERSION_COLUMNS, latest_versions, version_rows, versions_of
from placestat.sources.warehouse import Warehouse, checkpoint_id, new_load, of_load
from placestat.streaming.ingest import export_stream, is_listed, list_batch

HISTORY = "estimate_versions"
CURRENT = "current_estimates"
ALERTS = "revision_alerts"
BATCHES = "alert_batches"
#: Least relative change that is reported.
THRESHOLD = 0.1

ALERT_SCHEMA = (
    "cause_id int, location_id bigint, measure_id int, metric_id int, age_id int, sex_id int, year int, "
    "exported_at timestamp, source_file string, previous_val double, val double, rel_change double"
)


def alerts(versions: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Versions that differ from the one before by more than ``threshold`` of it.

    After an estimate of 0 any other one is reported, without a relative change.
    """
    before = F.lag("val").over(Window.partitionBy(*GRAIN).orderBy("exported_at"))
    compared = versions_of(versions).withColumn("previous_val", before)
    change = F.when(F.col("previous_val") != 0, (F.col("val") - F.col("previous_val")) / F.abs("previous_val"))
    from_zero = (F.col("previous_val") == 0) & (F.col("val") != 0)
    found = compared.withColumn("rel_change", change).filter((F.abs("rel_change") > threshold) | from_zero)
    return found.select(*(F.col(name).cast(kind).alias(name) for name, kind in map(str.split, ALERT_SCHEMA.split(", "))))


def alert_batch(store: Warehouse, batch: DataFrame, stream: str, batch_id: int, threshold: float = THRESHOLD) -> bool:
    """Take in one batch of export rows; False when it was taken in before."""
    if is_listed(store, BATCHES, stream, batch_id):
        return False
    load = new_load()
    store.append(HISTORY, of_load(version_rows(batch), load))
    new = store.read(HISTORY).filter(F.col("load") == load)
    touched = new.select(*GRAIN).distinct()
    # Listed batches and this one; what stopped batches left behind doesn't count.
    known = store.listed(HISTORY, BATCHES, new.drop("load").schema).unionByName(new.drop("load"))
    known = known.join(touched, list(GRAIN), "left_semi").select(*VERSION_COLUMNS)
    for table, found in ((ALERTS, alerts(known, threshold)), (CURRENT, latest_versions(known))):
        others = store.read(table, found.schema).join(touched, list(GRAIN), "left_anti")
        store.replace(table, others.select(*found.columns).unionByName(found))
    list_batch(store, BATCHES, stream, batch_id, load)
    return True


def run_alert_stream(
    spark: SparkSession, source: str, store: Warehouse, checkpoint: str, max_files_per_trigger: int | None = None, threshold: float = THRESHOLD
) -> None:
    """Process every available file under ``source``, then stop."""
    query = (
        export_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(lambda batch, number: alert_batch(store, batch, checkpoint_id(spark, checkpoint), number, threshold))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stored_alerts(store: Warehouse) -> DataFrame:
    return store.read(ALERTS, ALERT_SCHEMA)
