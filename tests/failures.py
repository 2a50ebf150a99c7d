"""Fault injection for simulating data store outages."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest

OUTAGE_MESSAGE = "this store is down for the test"


@contextmanager
def outage(store: object, method: str, afterwards: bool = False) -> Iterator[None]:
    """Patch ``method`` on ``store`` to raise, and assert that the block fails with that error.

    If ``afterwards`` is true, the original method runs before the error is raised.
    """
    original_method = getattr(store, method)

    def fail(*args, **kwargs):
        if afterwards:
            original_method(*args, **kwargs)
        raise OSError(OUTAGE_MESSAGE)

    with mock.patch.object(store, method, fail), pytest.raises(
        Exception, match=OUTAGE_MESSAGE
    ):
        yield
