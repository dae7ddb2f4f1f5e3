"""Tests that the README examples run as written and the job guide covers every job."""

import re
from pathlib import Path

import rowmend
from rowmend.plans.registry import discover_jobs
from tests.support import collect_sorted_rows


def read_document(relative_path):
    return (Path(__file__).parent.parent / relative_path).read_text(encoding="utf-8")


def test_readme_examples_run_in_sequence(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(rowmend, "build_session", lambda: spark)
    namespace = {}
    for example in re.findall(
        r"```python\n(.*?)```", read_document("README.md"), re.DOTALL
    ):
        exec(example.replace('"data/', f'"{tmp_path}/'), namespace)
    assert collect_sorted_rows(namespace["table"].read()) == collect_sorted_rows(
        namespace["staff"]
    )
    assert collect_sorted_rows(namespace["protected"].read()) == [
        ("E1", "Ilse", 750),
        ("E2", "Omar", 650),
    ]


def test_guide_describes_every_job_once():
    _, _, *job_sections = read_document("docs/jobs.md").split("\n## ")
    documented_jobs = re.findall(r"^\| `(\w+)`", "".join(job_sections), re.MULTILINE)
    assert sorted(documented_jobs) == list(discover_jobs())
