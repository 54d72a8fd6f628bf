import os
import tempfile
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))
sys.path.insert(0, str(Path(__file__).resolve().parent))


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    from rota.session import local_session
    # Tests own their session, so each run writes under its own checkpoint folder.
    session = local_session(app_name="rota-tests", cores="4", shuffle_partitions=8,
                            checkpoint_dir=tempfile.mkdtemp(prefix="rota-test-"))
    yield session
    session.stop()


MODEL_FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=MODEL_FOLDERS)
def case(request, spark, data_root):
    """A folder's tables with the row-by-row model's current documents and
    flat tables, for comparing jobs against the model."""
    import brute_force as bf
    from rota.sources.tables import RosterTables

    root = os.path.join(data_root, request.param)
    if not os.path.isdir(root):
        pytest.skip(f"no {request.param} folder")
    t = RosterTables(spark, root)
    docs = [(r.doc_path, r.team_id, r.received_at, r.body) for r in t.roster_docs.collect()]
    roles = sorted((r.role_pos, r.role, r.label, r.css) for r in t.duty_roles.collect())
    current = bf.current_rows(docs, {r[1] for r in roles})
    flat = bf.flatten(current, roles)

    def rows(name):
        return [tuple(r) for r in t.table(name).collect()]

    return {"spark": spark, "root": root, "current": current, "flat": flat, "rows": rows, "docs": docs,
            "roles": roles}


def got(case, name):
    from rota import entrypoints as E
    rows = getattr(E, name)(case["spark"], case["root"]).collect()
    return {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows}
