"""Replay a stored table into a streaming job in batches, in its original arrival order."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from logtally.functions.columns import search_sorted
from logtally.sources.folders import BATCH_RECORDS_PER_CORE, folder_stream
from logtally.storage import Folder, output_folder, scratch_folder

DELIVERIES = 3

# Allowed error in a batch boundary, as a fraction of one batch.
_QUANTILE_RELATIVE_ERROR = 0.03
# A batch of sorted rows may be a single file, which can be split across tasks only by row group.
_ROW_GROUP_BYTES = 2 * 2**20


class Replay:
    """Publishes all rows of ``df``, unchanged, to a watched folder in ascending ``order_by`` order.

    Each iteration publishes one batch. Draining a job after each iteration gives it one micro-batch
    per batch. More than ``deliveries`` batches are used if they would otherwise exceed the
    micro-batch size limit. Rows with equal sort keys share a batch, and nulls come first.
    """

    def __init__(
        self, df: DataFrame, order_by: Column | str, deliveries: int = DELIVERIES
    ) -> None:
        if deliveries < 1:
            raise ValueError("a replay has at least one delivery")
        self.rows = df
        self.order = col(order_by) if isinstance(order_by, str) else order_by
        self.deliveries = deliveries
        self.inbox = (scratch_folder(df.sparkSession, "replay") / "inbox").create()

    def stream(self) -> DataFrame:
        """Return a stream of the batches already published and all later ones."""
        schema = self.rows.schema.toDDL()
        return folder_stream(
            self.inbox.spark, self.inbox.path, schema, split_backlog=False
        )

    def new_output(self, output: str | None, prefix: str) -> Folder:
        """Return the job's output folder. It must be empty, since a replay always starts over."""
        folder = output_folder(self.inbox.spark, output, prefix)
        if folder.names(""):
            raise FileExistsError(
                f"a replay into {folder.path} would count its rows twice"
            )
        return folder

    def __iter__(self) -> Iterator[int]:
        max_batch_rows = (
            BATCH_RECORDS_PER_CORE * self.inbox.spark.sparkContext.defaultParallelism
        )
        num_batches = max(
            self.deliveries, math.ceil(self.rows.count() / max_batch_rows)
        )
        sort_key = self.order.cast("double")
        quantiles = [batch_id / num_batches for batch_id in range(num_batches)]
        keys_df = self.rows.select(sort_key.alias("at"))
        bounds = keys_df.approxQuantile(
            "at", quantiles, _QUANTILE_RELATIVE_ERROR / num_batches
        )[1:]
        staging = self.inbox.sibling("waiting")
        batched_df = self.rows.withColumn(
            "delivery", search_sorted(sort_key, bounds, "double")
        )
        writer = batched_df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
        writer.partitionBy("delivery").parquet(staging.path)
        for batch_id in range(num_batches):
            partition = staging / f"delivery={batch_id}"
            if not partition.exists():
                self.rows.limit(0).write.parquet(partition.path)
            partition.publish_as(self.inbox / f"delivery-{batch_id}")
            yield batch_id
