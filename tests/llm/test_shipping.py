from __future__ import annotations

import importlib
import inspect
import pkgutil
import subprocess
import sys

from pyspark import cloudpickle

from quotehouse import llm


def test_executor_code_unpickles_without_package_installed():
    modules = [
        importlib.import_module(f"{llm.__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(llm.__path__)
    ]
    executor_objects = [
        value
        for module in modules
        for value in vars(module).values()
        if getattr(value, "__module__", None) == module.__name__
        and (
            inspect.isclass(value)
            or (
                inspect.isfunction(value)
                and "batches" in inspect.signature(value).parameters
            )
        )
    ]
    unpickle_script = "import pickle, sys; sys.modules['quotehouse'] = None; pickle.load(sys.stdin.buffer)"
    assert len(executor_objects) > 30
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(executor_objects),
        check=True,
    )
