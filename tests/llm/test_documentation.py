"""Tests that the package README has a runnable example and lists every job."""

import inspect
import re
from pathlib import Path

from rowmend.llm import jobs

GUIDE = Path(jobs.__file__).with_name("README.md").read_text(encoding="utf-8")


def test_readme_example_runs(spark, data_root):
    namespace = {"spark": spark, "data_dir": data_root / "sf0.001"}
    exec(re.search(r"```python\n(.*?)```", GUIDE, re.DOTALL)[1], namespace)
    assert (
        0
        < namespace["tokens"].filter("size(ids) > 0").count()
        < namespace["docs"].count()
    )


def test_readme_lists_every_job():
    for name, function in inspect.getmembers(jobs, inspect.isfunction):
        assert f"`{name}`" in GUIDE or list(inspect.signature(function).parameters) != [
            "spark",
            "data_dir",
        ]
