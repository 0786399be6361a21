import os
import tempfile

import pytest

from geotrend.session import build_session


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="geotrend-test-ckpt-")
    session = build_session(
        "local[4]",
        spark__sql__shuffle__partitions="8",
        spark__checkpoint__dir=ckpt,
        spark__sql__streaming__checkpointLocation=tempfile.mkdtemp(prefix="geotrend-test-stream-"),
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR names no folder of test tables")
    return root
