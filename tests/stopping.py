"""Fault injection to simulate a node failure at a chosen point in a job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from martwright.sources.files import Folder


@contextmanager
def stopped_at_publication(number: int, just_after: bool = False) -> Iterator[None]:
    """Inject a failure just before, or just after, the n-th commit and assert that the block raises it."""
    create_text = Folder.create_text
    call_counter = count(1)

    def create_text_or_fail(folder: Folder, path: str, text: str) -> None:
        call_number = next(call_counter)
        if call_number < number or (call_number == number and just_after):
            create_text(folder, path, text)
        if call_number >= number:
            raise OSError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Folder, "create_text", create_text_or_fail)
        yield
