import pytest


@pytest.fixture(params=["broadcast", "salted"])
def join_style(request, monkeypatch, configure) -> str:
    """Run a test with both join strategies: broadcast (for small tables) and salted (for large ones)."""
    if request.param == "salted":
        request.getfixturevalue("hot_keys")
        monkeypatch.setattr("ledgerflow.llm.columns.BROADCAST_BYTES", -1)
        configure("spark.sql.autoBroadcastJoinThreshold", -1)
    return request.param
