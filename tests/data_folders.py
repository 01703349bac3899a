"""The folders of test tables, found through TEST_DATA_DIR."""

import os


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
