"""Shared fixture: one local Spark session."""

from __future__ import annotations

import tempfile

import pytest

from rfmforge.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4,
                            spark__sql__warehouse__dir=tempfile.mkdtemp(prefix="wh-"))
    yield session
    session.stop()
