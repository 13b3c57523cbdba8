"""Stage events into date partitions as their files arrive."""

from pyspark.sql import DataFrame

from adrank.operators.events import validate_dates, filter_active_advertisers
from adrank.sources.event_store import EventStore
from adrank.streaming.runner import run_foreach_batch


def stage_stream(
    events: DataFrame, advertisers: DataFrame, store: EventStore, checkpoint_dir: str
) -> None:
    """Append active advertisers' events, including late ones, to their date partition exactly once.

    Events without a valid date are quarantined. Each store must be used with only one checkpoint.
    """

    def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.write(
            validate_dates(filter_active_advertisers(batch_df, advertisers)),
            load=f"batch-{batch_id}",
        )

    run_foreach_batch(events, stage_batch, checkpoint_dir)
