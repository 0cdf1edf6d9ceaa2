"""Where jobs put their intermediate tables."""

from types import SimpleNamespace

import pytest

from paytally import session


def made_session(master: str, **settings: str) -> SimpleNamespace:
    """As much of a Spark session as the folder's choice looks at."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda name, default=None: settings.get(name, default)))


def test_a_cluster_must_name_its_shared_folder():
    settings = {"spark.sql.warehouse.dir": "/warehouse"}
    assert session.checkpoint_root(made_session("local[4]", **settings)).startswith("/warehouse/")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.checkpoint_root(made_session("yarn", **settings))
    settings["spark.checkpoint.dir"] = "hdfs:///shared"
    assert session.checkpoint_root(made_session("yarn", **settings)) == "hdfs:///shared"
