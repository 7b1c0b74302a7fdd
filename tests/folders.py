"""Where the test tables are."""

import os


def data_root(name: str) -> str:
    """A scale folder (sf0.001, sf0.01, sf0.1) or the small dirty copy ("odd") beside them."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
