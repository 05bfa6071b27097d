"""Fault injection that simulates a node failure at a chosen point in a job."""

from contextlib import contextmanager

import pytest

from ledgerwing.sources.files import Location


@contextmanager
def stopping_before(destination_part: str):
    """Fail just before committing an output whose path contains `destination_part`, and skip cleanup."""
    original_rename = Location.rename

    def failing_rename(staging: Location, destination: Location) -> None:
        if destination_part in destination.path:
            raise RuntimeError("stopped for the test")
        original_rename(staging, destination)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "rename", failing_rename)
        patch.setattr(Location, "delete", lambda location: None)
        with pytest.raises(Exception, match="stopped for the test"):
            yield
