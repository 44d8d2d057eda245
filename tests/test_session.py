import pytest

from logbrook import session


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    def __init__(self, master):
        self.master = master
        self.applicationId = "app-" + master


class _Session:
    def __init__(self, value, master):
        self.conf = _Conf(value)
        self.sparkContext = _Context(master)


def test_shared_dir_reads_the_setting():
    assert session.shared_dir(_Session("hdfs://nn/shared/", "yarn")) == "hdfs://nn/shared"


def test_local_session_without_setting_gets_one_folder():
    s = _Session(None, "local[4]")
    first = session.shared_dir(s)
    assert first == session.shared_dir(s)
    assert session.run_dir(s, "job").startswith(first + "/job/run-")


def test_cluster_session_without_setting_is_refused():
    with pytest.raises(RuntimeError):
        session.shared_dir(_Session(None, "yarn"))
