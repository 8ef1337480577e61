"""Keyword-argument construction and persistence for pipeline stages."""

from typing import Any, ClassVar

from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable


def param(name: str, doc: str) -> Param:
    """Declare a stage parameter. Its value must be JSON-serializable so that the stage can be saved."""
    return Param(Params._dummy(), name, doc)


class Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for stages that accept params as keyword arguments and store all their state in params."""

    defaults: ClassVar[dict[str, Any]] = {}

    def __init__(self, **values: Any):
        super().__init__()
        self._setDefault(**self.defaults)
        self._set(
            **{
                name: list(value) if isinstance(value, tuple) else value
                for name, value in values.items()
            }
        )

    def __getitem__(self, name: str) -> Any:
        return self.getOrDefault(name)
