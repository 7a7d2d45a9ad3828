"""Folders of the table sets, from the environment variable TEST_DATA_DIR."""

from __future__ import annotations

import os


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(scale: str) -> str:
    return os.path.join(data_dir(), scale)
