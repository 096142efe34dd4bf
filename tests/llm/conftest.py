import pytest

from tests.deliveries import sample_data_dir


@pytest.fixture(scope="session")
def small_source() -> str:
    return str(sample_data_dir("sf0.001"))
