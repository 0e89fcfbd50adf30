"""Where the tables for the tests are."""

from __future__ import annotations

import os


def data_dir(name: str) -> str:
    """A folder of tables: sf0.001, sf0.01, sf0.1, or odd, which has nulls, repeated rows and repeated keys."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
