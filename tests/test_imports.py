"""Every library module imports on its own, without a Spark session."""

from __future__ import annotations

import importlib
import pkgutil

import riskframe


def test_all_modules_import():
    names = [m.name for m in pkgutil.walk_packages(riskframe.__path__, "riskframe.")]
    assert len(names) > 20
    for name in names:
        importlib.import_module(name)
