import pytest
from pyspark.sql.udf import UserDefinedFunction


@pytest.fixture
def no_python_on_executors(monkeypatch):
    """Fail the test as soon as any kind of Python UDF is created."""
    monkeypatch.setattr(
        UserDefinedFunction, "__init__", lambda *_, **__: pytest.fail("Python UDF")
    )
