import os


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], f"sf{sf}")
