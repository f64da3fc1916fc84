import io
import os
import random
from types import FunctionType

import pytest
from pyspark import cloudpickle
from pyspark.serializers import CloudPickleSerializer
from tokenizers import Tokenizer

from threadlens.llm.chunks import DEFAULT_TOKENIZER


class SelfContainedPickler(cloudpickle.Pickler):
    def reducer_override(self, obj):
        reduced = super().reducer_override(obj)
        if reduced is NotImplemented and isinstance(obj, FunctionType | type):
            assert not obj.__module__.startswith(
                "threadlens"
            ), f"executors would import {obj}"
        return reduced


@pytest.fixture(autouse=True)
def task_code_needs_no_installed_package(monkeypatch):
    def validate_and_serialize(
        serializer, obj, original_dumps=CloudPickleSerializer.dumps
    ) -> bytes:
        SelfContainedPickler(io.BytesIO()).dump(obj)
        return original_dumps(serializer, obj)

    monkeypatch.setattr(CloudPickleSerializer, "dumps", validate_and_serialize)


@pytest.fixture(scope="session")
def token_ids():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def tricky_texts() -> list[str]:
    """Generate random texts from fragments that exercise different tokenizer splitting rules."""
    rng = random.Random(0)
    fragments = [
        *"the Ab s ll 's 'll ' 12 . ?! é ß 中 😂 é <|endoftext|> <| |> _".split(),
        *[
            " ",
            " ",
            " ",
            "  ",
            "\n",
            "\n\n",
            "\t",
            "\r\n",
            " ",
            " ",
            "\x85",
            "\x1c",
            "\0",
        ],
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3_000)]


@pytest.fixture
def without_python(spark, monkeypatch):
    """Fail the test if it uses a Python UDF or accesses `DataFrame.rdd`."""

    def fail_on_python_use(*_, **__):
        raise AssertionError("this operator has to stay in the JVM")

    monkeypatch.setattr("pyspark.sql.udf._wrap_function", fail_on_python_use)
    monkeypatch.setattr(type(spark.range(0)), "rdd", property(fail_on_python_use))
