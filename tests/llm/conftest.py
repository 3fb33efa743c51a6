import pytest

from tests.support import data_folder


@pytest.fixture(scope="session")
def corpus():
    """Return the path to a sample dataset with enough labels for training."""
    return data_folder("sf0.01")
