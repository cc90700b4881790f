"""Ship executor-side Python code with the tasks that use it.

Functions run inside Spark tasks (Arrow UDFs, ``mapInArrow`` senders) are
pickled by value, so executors need not have this package installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
