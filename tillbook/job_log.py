"""Job progress and failure logging, using the standard `logging` module."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

log = logging.getLogger("tillbook")


@contextmanager
def logged(job: str) -> Iterator[None]:
    """Log a job's start and completion. Exceptions are logged with a traceback and re-raised."""
    start_time = time.monotonic()
    log.info("%s started", job)
    try:
        yield
    except Exception:
        log.exception("%s failed", job)
        raise
    log.info("%s finished in %.1f s", job, time.monotonic() - start_time)
