"""Where intermediate tables go when no checkpoint folder is set."""

from types import SimpleNamespace

import pytest

from tidewire.session import checkpoint_root


class Context(SimpleNamespace):
    folder = None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


def session(master, folder=None):
    conf = SimpleNamespace(get=lambda name, default=None: folder or default)
    return SimpleNamespace(conf=conf, sparkContext=Context(master=master))


def test_a_local_session_gets_one_folder_of_its_own():
    spark = session("local[4]")
    assert checkpoint_root(spark) == checkpoint_root(spark) == spark.sparkContext.folder


def test_a_cluster_needs_a_shared_folder():
    assert checkpoint_root(session("spark://host:7077", "/shared")) == "/shared"
    with pytest.raises(RuntimeError):
        checkpoint_root(session("spark://host:7077"))
