"""Fault injection helpers for interrupting a job at critical points."""

import itertools
from contextlib import contextmanager

import pytest

from freshet.runtime import files


class Stop(Exception):
    """Raised to simulate the application being killed."""


def stop(*_args, **_kwargs):
    raise Stop


@contextmanager
def stopping_at_commit(nth: int, marked: bool = False):
    """Raise ``Stop`` after the data for the nth commit to a stored table is written.

    If ``marked`` is true, write the commit marker before raising.
    """
    original_write_text = files.write_text
    commit_counter = itertools.count(1)

    def write_or_stop(spark, path, text=""):
        if "/commits/" in path and next(commit_counter) >= nth:
            if marked:
                original_write_text(spark, path, text)
            raise Stop
        original_write_text(spark, path, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "write_text", write_or_stop)
        yield
