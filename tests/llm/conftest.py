import pytest

from assayflow.llm import joins


@pytest.fixture
def at_scale(monkeypatch):
    """Lower the thresholds so small tables use the large-table code paths: salted keys and no broadcast joins."""
    monkeypatch.setattr(joins, "HOT_ROWS", 8)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)


@pytest.fixture(params=["small", "at_scale"])
def any_scale(request):
    if request.param == "at_scale":
        request.getfixturevalue("at_scale")
