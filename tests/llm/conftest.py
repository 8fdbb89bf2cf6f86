import pytest

from caselake.llm import buckets, ordering


@pytest.fixture
def tiny_tiles(monkeypatch):
    """Lower the size limits so buckets and groups of a few dozen rows are split across tasks."""
    monkeypatch.setattr(buckets, "TILE_SIDE", 8)
    monkeypatch.setattr(ordering, "SLICE_ROWS", 5)
