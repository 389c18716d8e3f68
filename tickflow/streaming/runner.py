"""Running a streaming query to the end of its input and restarting it.

Queries use the ``availableNow`` trigger: they consume everything present,
in as many micro-batches as the source limits allow, and stop.  Running the
same query again on the same checkpoint resumes after the last committed
batch, which is how a stop and restart behave.
"""

import os

from pyspark.sql import DataFrame


def run_to_end(writer_factory, checkpoint: str, runs: int = 2) -> None:
    """Start the query built by ``writer_factory()`` (a DataStreamWriter)
    ``runs`` times on one checkpoint, each run draining what is available."""
    for _ in range(runs):
        query = writer_factory().option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def checkpoint_of(run_dir: str, name: str) -> str:
    """Checkpoint folder of query ``name`` in a run folder."""
    return os.path.join(run_dir, "_checkpoints", name)


def batch_writer(fn):
    """Adapter for ``foreachBatch``: ``fn(batch_df, batch_id)``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        fn(batch, int(batch_id))
    return handle
