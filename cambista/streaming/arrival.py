"""Arrival order validation for order-sensitive streaming jobs.

The file source reads files by modification time. Order within a micro-batch doesn't matter, but
emitted output can't be retracted if a later batch contains rows that arrived earlier.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cambista.sources.files import Location, OwnLocation
from cambista.sources.sinks import BatchHandler

OUT_OF_ORDER_ERROR = (
    "a batch holds rows that arrived before those of an earlier batch: land files in arrival "
    "order, or start from a new checkpoint without a limit on the files per batch"
)


def enforce_arrival_order(
    handler: BatchHandler, checkpoint: str, *tiebreak_cols: str
) -> BatchHandler:
    """Wrap a batch handler so that an out-of-order batch fails before any output is written.

    Rows are ordered by ``received_at``, then by the integer columns in `tiebreak_cols`. Each
    batch's maximum arrival key is saved in the checkpoint directory as a high-water mark.
    """
    arrival_key = F.array(F.unix_micros("received_at"), *tiebreak_cols)
    marker_files: list[OwnLocation] = []

    def validate_and_handle(batch_df: DataFrame, batch_id: int) -> None:
        marker_dir = Location(batch_df.sparkSession, checkpoint) / "last-arrivals"
        min_arrival, max_arrival = batch_df.agg(
            F.min(arrival_key), F.max(arrival_key)
        ).collect()[0]
        seen_batch_ids = [
            int(name.removesuffix(".json")) for name in marker_dir.names()
        ]
        if min_arrival and batch_id not in seen_batch_ids:
            if (
                seen_batch_ids
                and min_arrival
                < (marker_dir / f"{max(seen_batch_ids)}.json").read_json()
            ):
                raise ValueError(OUT_OF_ORDER_ERROR)
            marker_files.append(
                (marker_dir / f"{batch_id}.json").create_json(max_arrival)
            )
            if len(marker_files) > 1:
                marker_files.pop(0).remove()
        handler(batch_df, batch_id)

    return validate_and_handle
