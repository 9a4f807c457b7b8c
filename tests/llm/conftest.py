"""Shared fixtures for the corpus tests."""

import pytest


@pytest.fixture
def small_batches(settings) -> None:
    """Limit the Arrow batch size so each group reaches Python in multiple batches, as a large group would."""
    settings({"spark.sql.execution.arrow.maxBytesPerBatch": "200"})
