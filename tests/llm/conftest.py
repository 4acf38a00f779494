"""Fixtures for the corpus operators."""

import pytest

from shiftledger.llm.corpus import BROADCAST_LIMIT_KEY


@pytest.fixture
def shuffling(scattered_session):
    """Return a session with broadcasting disabled, forcing shuffle-based plans."""
    session = scattered_session()
    session.conf.set(BROADCAST_LIMIT_KEY, 0)
    return session


@pytest.fixture(params=["spark", "shuffling"])
def either_plan(request):
    return request.getfixturevalue(request.param)
