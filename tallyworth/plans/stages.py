"""Timing and error reporting for named job stages."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

from tallyworth.errors import StageError

log = logging.getLogger(__name__)


@contextmanager
def stage(name: str) -> Iterator[None]:
    """Log the block's duration, and wrap any exception in a ``StageError`` with the stage name."""
    start_time = time.monotonic()
    try:
        yield
    except Exception as error:
        raise StageError(name, error) from error
    log.info("stage '%s' took %.1f s", name, time.monotonic() - start_time)
