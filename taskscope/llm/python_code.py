"""Running this package's Python functions on executors."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship(*modules: str) -> None:
    """Send the named modules along with the functions that use them.

    Executors then need not have the package installed.
    """
    for name in modules:
        cloudpickle.register_pickle_by_value(sys.modules[name])
