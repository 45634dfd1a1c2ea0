import os
import tempfile

import pytest

from staffline.session import build_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app_name="staffline-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="staffline-tests-"))
    yield session


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def table_dirs(root: str) -> list[str]:
    """The small scale and, when present, the copy with nulls and repeated keys beside it."""
    dirs = [os.path.join(root, "sf0.01")]
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(root, "odd")):
        odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        dirs.append(odd)
    return dirs


@pytest.fixture(scope="session", params=["small", "odd"])
def any_dir(request, data_root) -> str:
    dirs = table_dirs(data_root)
    if request.param == "odd":
        if len(dirs) < 2:
            pytest.skip("no copy with odd rows next to the test data")
        return dirs[1]
    return dirs[0]
