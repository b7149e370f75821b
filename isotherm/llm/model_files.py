"""Save and load fitted models so that later batches of a corpus are scored consistently.

A model file is a NumPy archive of the model's fields. It contains no pickles, so loading it does
not execute code.
"""

import io
from typing import TypeVar, get_type_hints

import numpy as np
from pyspark.sql import SparkSession

from isotherm.llm.language import Profiles
from isotherm.llm.toxicity import ToxicityModel
from isotherm.sources.files import Files

Model = TypeVar("Model", ToxicityModel, Profiles)


def write_model(
    spark: SparkSession, model: ToxicityModel | Profiles, path: str
) -> None:
    """Write a model to a new file on any file system that Spark can access."""
    fs, buffer = Files(spark), io.BytesIO()
    fs.require_absent(path)
    np.savez_compressed(buffer, **model._asdict())
    fs.write_bytes(path, buffer.getvalue())


def read_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load a model from a file, raising ``ValueError`` if its fields do not match ``model_class``."""
    field_types = get_type_hints(model_class)
    with np.load(
        io.BytesIO(Files(spark).read_bytes(path)), allow_pickle=False
    ) as archive:
        fields = dict(archive)
    if fields.keys() != field_types.keys():
        raise ValueError(
            f"{path} does not hold a model of the kind {model_class.__name__}"
        )
    native_fields = {
        name: fields[name].tolist()
        for name in field_types
        if field_types[name] is not np.ndarray
    }
    return model_class(**fields | native_fields)
