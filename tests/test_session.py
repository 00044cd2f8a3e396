"""The shared folder comes from the session; one writer at a time holds a table."""

from __future__ import annotations

import json
import os
import tempfile
import time

import pytest

from hazecast.session import scratch_path, shared_dir
from hazecast.sources.store import writer_lock


def test_shared_folder_follows_the_session(spark):
    folder = shared_dir(spark)
    assert folder
    assert scratch_path(spark, "x").startswith(folder + "/hazecast/x-")
    assert scratch_path(spark, "x") != scratch_path(spark, "x")


def test_second_writer_is_refused_and_lock_released(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="lock-test-"), "store")
    with writer_lock(spark, table, lease=4):
        with pytest.raises(RuntimeError):
            with writer_lock(spark, table):
                pass
    with writer_lock(spark, table):
        pass
    assert os.listdir(table + ".lock") == []


def test_lock_of_a_killed_writer_runs_out(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="lock-test-"), "store")
    os.mkdir(table + ".lock")
    with open(os.path.join(table + ".lock", "4"), "w") as left:
        json.dump({"owner": "killed", "until": time.time() + 2}, left)
    begun = time.time()
    with writer_lock(spark, table, lease=4) as check:
        assert time.time() - begun > 1
        check()
        # Someone took over while this writer stood still.
        open(os.path.join(table + ".lock", "6"), "w").close()
        with pytest.raises(RuntimeError):
            check()


def test_a_living_writer_renews_its_lock(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="lock-test-"), "store")
    with writer_lock(spark, table, lease=2):
        time.sleep(3)
        with pytest.raises(RuntimeError):
            with writer_lock(spark, table, lease=2):
                pass
