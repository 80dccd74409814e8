"""Recovery drills: crash a stage in mid-batch, to restart it and see that nothing is lost."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException

from tributary.streaming.stage import Stage


class DrillCrash(RuntimeError):
    """The failure that a drill injects."""


@contextmanager
def crash_drill(stage: Stage, from_batch: int = 0) -> Iterator[None]:
    """Within the block, fail the stage right after it has written the main files of a batch.

    The stream that the failure stops ends the block quietly. Any other failure is raised.

    Args:
        from_batch: Micro-batches with a lower id pass undisturbed.
    """

    def crash(batch_id: int) -> None:
        if batch_id >= from_batch:
            raise DrillCrash(f"recovery drill in batch {batch_id} of {stage.name}")

    stage.listeners.append(crash)
    try:
        yield
    except StreamingQueryException as error:
        # A Python error reaches us through the JVM, as text.
        if DrillCrash.__name__ not in str(error):
            raise
    finally:
        stage.listeners.remove(crash)
