"""Values and source code that Python functions on executors need."""

from __future__ import annotations

import os
import tempfile
import zipfile
from functools import cache
from typing import Any

from pyspark import Broadcast, SparkContext
from pyspark.sql import DataFrame


@cache
def _ship(application: str) -> None:
    """Send this package's source files to the executors of a running application."""
    top = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    archive = os.path.join(tempfile.mkdtemp(prefix="stintwise-"), "stintwise.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for folder, _, names in os.walk(top):
            for name in sorted(names):
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    out.write(path, os.path.relpath(path, os.path.dirname(top)))
    SparkContext.getOrCreate().addPyFile(archive)


def share(df: DataFrame, value: Any = None) -> Broadcast:
    """Broadcast a value of bounded size to Python functions on executors, which need no installed copy of this package."""
    context = df.sparkSession.sparkContext
    _ship(context.applicationId)
    return context.broadcast(value)
