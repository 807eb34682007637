"""Fault injection for verifying that jobs recover from failures."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa

from heatline.session import register_module_by_value
from heatline.sinks.receivers import ParquetReceiver

register_module_by_value(__name__)

DRILL_MESSAGE = "Stopped on purpose by a recovery drill"


class FailingSink(ParquetReceiver):
    """Simulates a partial write by storing half of its first batch and then failing."""

    def write(self, rows: pa.RecordBatch) -> None:
        super().write(rows.slice(0, (len(rows) + 1) // 2))
        raise OSError(DRILL_MESSAGE)


def make_failure_hook(output_name: str) -> Callable[[str], None]:
    """Return a hook that fails a multi-output job after ``output_name`` is written."""

    def hook(written_output: str) -> None:
        if written_output == output_name:
            raise RuntimeError(DRILL_MESSAGE)

    return hook
