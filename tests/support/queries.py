"""Discover all predefined warehouse queries by walking the `queries` modules."""

from __future__ import annotations

import importlib
import inspect
import pkgutil

from funnelhouse import jobs, plans, streaming

QUERIES = {
    name: function
    for package in (jobs, plans, streaming)
    for module_info in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    if module_info.name.endswith(".queries")
    for name, function in vars(importlib.import_module(module_info.name)).items()
    if inspect.isfunction(function)
    and function.__module__ == module_info.name
    and function.__annotations__["return"] == "DataFrame"
}
