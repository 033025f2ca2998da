"""The error rule shared by every model call."""

from __future__ import annotations

import time


class InvalidRequest(Exception):
    """The service rejected this input as invalid; the row's result is null."""


class TransientError(Exception):
    """A failure worth retrying, such as throttling or a timeout."""


def call_model(fn, *args, retries: int = 3, backoff: float = 0.5, **kwargs):
    """Call ``fn`` under the error rule: invalid → None, transient → bounded retries, else raise."""
    attempt = 0
    while True:
        try:
            return fn(*args, **kwargs)
        except InvalidRequest:
            return None
        except TransientError:
            attempt += 1
            if attempt > retries:
                raise
            time.sleep(backoff * (2 ** (attempt - 1)))
