"""Ship pandas-side helpers to Python workers with the task itself.

Functions that run inside ``applyInPandas``/``mapInPandas`` live in small
self-contained modules.  Registering such a module with cloudpickle "by
value" sends its code along with each task, so executors need not have
the package installed (a cluster may still install it; both work).
"""

from __future__ import annotations

import sys


def ship_with_tasks(module_name: str) -> None:
    from pyspark import cloudpickle
    module = sys.modules[module_name]
    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass
