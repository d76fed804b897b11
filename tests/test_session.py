"""Session helpers on clusters and in workers without the package on their path."""

import os
import subprocess
import sys
from types import SimpleNamespace

import pytest

from adlens.session import checkpoint_root

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from adlens.operators.extract import extract_details
from adlens.session import local_session
spark = local_session(1, 1)
pages = spark.createDataFrame([(1, "/job/12345678", '<div data-automation="jobAdDetails">Text</div>')],
                              "page_id long, url string, body string")
print("found", extract_details(pages).first().description)
"""


def test_workers_find_the_package_from_another_folder(tmp_path):
    top = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    run = subprocess.run([sys.executable, "-c", SCRIPT, top], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=200)
    assert "found Text" in run.stdout, run.stderr[-2000:]


def test_a_cluster_needs_a_shared_folder():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default: default), sparkContext=context)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(session)
