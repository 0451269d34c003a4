"""Retry logic for failed pipeline steps."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from itertools import count
from typing import TypeVar

T = TypeVar("T")
logger = logging.getLogger(__name__)

MAX_RETRIES = 2
RETRY_WAIT_S = 5.0


def with_retries(
    action: Callable[[], T], wait_s: float = RETRY_WAIT_S
) -> tuple[T, int]:
    """Run an action, retrying up to MAX_RETRIES times. Return its result and the number of attempts.

    Errors raised explicitly by a query, such as conversion failures, are deterministic and are not retried.
    """
    for attempt in count(1):
        try:
            return action(), attempt
        except Exception as error:
            if attempt > MAX_RETRIES or "USER_RAISED_EXCEPTION" in str(error):
                raise
            logger.warning(
                "A model failed; trying again in %s s.", wait_s, exc_info=True
            )
            time.sleep(wait_s)
