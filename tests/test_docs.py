"""Tests that the README example runs and the documented settings match the defaults."""

import json
import re
from pathlib import Path
from repcadence.settings import Settings

REPO_ROOT = Path(__file__).parents[1]


def extract_code_block(doc_path: str, language: str) -> str:
    return re.search(
        rf"```{language}\n(.*?)```", (REPO_ROOT / doc_path).read_text(), re.DOTALL
    )[1]


def test_readme_python_example_runs(worked_example, warehouse, capsys):
    example = extract_code_block("README.md", "python").replace(
        "/data/tables", worked_example.folder
    )
    exec(example.replace("/data/sales", warehouse.root), {})
    assert "booked_per_rep" in capsys.readouterr().out


def test_documented_settings_match_defaults():
    assert (
        json.loads(extract_code_block("docs/operations.md", "json"))
        == Settings().to_json()
    )
