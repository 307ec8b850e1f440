"""Fixtures that make small test corpora use the same query plans as large ones."""

import pytest

from modelyard.operators import skew


@pytest.fixture
def shuffling_spark(spark, monkeypatch):
    """Return a session that disables broadcast joins and salts any key with more than two rows."""
    original_hot_keys = skew._hot_keys
    monkeypatch.setattr(skew, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(
        skew, "_hot_keys", lambda keys, _: original_hot_keys(keys, rows_per_salt=2)
    )
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
