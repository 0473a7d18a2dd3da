import os

import pytest


@pytest.fixture(scope="session")
def corpus_dirs(data_root):
    """Folders whose corpus tables the checks against plain Python read."""
    return [os.path.join(data_root, name) for name in ("sf0.001", "odd") if os.path.isdir(os.path.join(data_root, name))]
