"""Autouse fixtures for the corpus operator tests."""

import re

import pytest
from pyspark.serializers import CloudPickleSerializer


@pytest.fixture(autouse=True)
def task_code_needs_no_installation(monkeypatch):
    """Assert that tasks use no repcadence code outside ``llm``, the only package sent to executors."""
    original_dumps = CloudPickleSerializer.dumps

    def checked_dumps(serializer, task):
        pickled = original_dumps(serializer, task)
        assert not re.findall(rb"repcadence\.(?!llm)[\w.]+", pickled)
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", checked_dumps)
