"""Where jobs write: the shared folder comes from the session."""

from __future__ import annotations

import pytest

from orderyard import session


class _Conf:
    def __init__(self, value=None):
        self.values = {"spark.checkpoint.dir": value}

    def get(self, key, default=None):
        return self.values.get(key) or default

    def set(self, key, value):
        self.values[key] = value


class _Context:
    def __init__(self, master):
        self.master = master
        self.folder = None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


class _Session:
    """A stand-in exposing only what the folder lookup reads."""

    def __init__(self, master, folder=None):
        self.conf = _Conf(folder)
        self.sparkContext = _Context(master)


def test_configured_folder_is_used():
    s = _Session("spark://cluster:7077", "hdfs://shared/checkpoints/")
    assert session.base_dir(s) == "hdfs://shared/checkpoints"
    assert session.new_folder(s, "x").startswith("hdfs://shared/checkpoints/x-")


def test_cluster_without_shared_folder_is_refused():
    with pytest.raises(RuntimeError):
        session.base_dir(_Session("yarn"))


def test_local_session_gets_its_own_folder():
    s = _Session("local[2]")
    folder = session.base_dir(s)
    assert folder and s.conf.get("spark.checkpoint.dir") == folder
    assert session.base_dir(s) == folder
