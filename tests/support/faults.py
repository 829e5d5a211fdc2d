"""Fault injection helpers that make a job crash or fail at a chosen point."""

from itertools import count
from unittest import mock

from pagesheaf.files import SharedPath
from pagesheaf.sources.database import Database


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def crash_before_commit(commit_number):
    """Crash just before the ``commit_number``-th commit from now, with its data written but not yet published."""
    original_publish = SharedPath.publish_text
    commit_counter = count(1)

    def publish_or_crash(path, text):
        if next(commit_counter) == commit_number:
            raise SimulatedCrash("stopped for the test")
        original_publish(path, text)

    return mock.patch.object(SharedPath, "publish_text", publish_or_crash)


def fail_writes_to(table):
    """Raise ``OSError`` on every write that includes ``table``."""
    original_write = Database.write

    def write_or_fail(database, changes):
        if table in changes:
            raise OSError("made-up storage failure")
        original_write(database, changes)

    return mock.patch.object(Database, "write", write_or_fail)
