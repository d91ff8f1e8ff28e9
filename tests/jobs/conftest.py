import pytest

from tests.support import plain


@pytest.fixture(scope="session")
def train(data_dir):
    return plain.table(data_dir, "train_listings")


@pytest.fixture(scope="session")
def score(data_dir):
    return plain.table(data_dir, "score_listings")
