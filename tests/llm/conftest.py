"""Autouse fixture that checks serialized task dependencies in every corpus operator test."""

import re

import pytest
from pyspark.serializers import CloudPickleSerializer


@pytest.fixture(autouse=True)
def tasks_need_no_installed_library(monkeypatch):
    """Assert that pickled task code references no ``varve`` module outside ``varve.llm``.

    Only ``varve.llm`` is shipped to the executors with a job.
    """
    original_dumps = CloudPickleSerializer.dumps

    def checked_dumps(serializer, obj):
        data = original_dumps(serializer, obj)
        assert not re.search(rb"(?<!spark\.)varve\.(?!llm)\w+", data)
        return data

    monkeypatch.setattr(CloudPickleSerializer, "dumps", checked_dumps)
