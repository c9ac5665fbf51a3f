"""Make this package importable by Python workers.

The page parser and the feed-file reader run as Arrow batch functions in Python
workers, which import this package by name. On a cluster the deployment ships
it, with ``spark-submit --py-files`` or an environment that has it installed.
A local-mode session, where this machine is the whole cluster, gets a zip of
the package through ``addPyFile`` once per SparkContext instead.
"""

from __future__ import annotations

import os
import tempfile
import threading
import zipfile

from pyspark.sql import SparkSession

_lock = threading.Lock()
_shipped: set[str] = set()


def _package_zip() -> str:
    root = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(root)
    folder = tempfile.mkdtemp(prefix="dirforge-pkg-")
    target = os.path.join(folder, "dirforge.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _dirs, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, parent))
    return target


def ensure_workers_can_import(spark: SparkSession) -> None:
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        return
    key = sc.applicationId
    with _lock:
        if key in _shipped:
            return
        sc.addPyFile(_package_zip())
        _shipped.add(key)
