"""Shared fixtures for the corpus tests."""

import pytest


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    """Run a test twice: with default thresholds, and with broadcast joins and single-task search disabled."""
    if request.param == "shuffled":
        monkeypatch.setattr("pagesheaf.operators.skew.MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr("pagesheaf.llm.components.BRIDGES_PER_TASK", 0)
