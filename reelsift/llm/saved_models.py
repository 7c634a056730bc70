"""Persist fitted models so that later runs and other parts of a corpus are scored with the same model.

A model is a nested structure of named tuples, lists, dictionaries, arrays and numbers. It is written through Spark as a
single row of JSON, so any file system works and loading it never executes code from the file.
"""

import json
import uuid
from collections.abc import Callable

import numpy as np
from pyspark.sql import SparkSession

from reelsift.llm.boosting import Forest, Split
from reelsift.llm.crf import ChainModel
from reelsift.llm.personal_data import PersonalDataModel
from reelsift.session import create_small_df
from reelsift.sources.paths import glob_paths

_MODEL_CLASSES = {
    cls.__name__: cls for cls in (PersonalDataModel, Forest, Split, ChainModel)
}
_SCHEMA = "model string"


def _serialize(value: object) -> object:
    if isinstance(value, np.ndarray):
        return {"$dtype": value.dtype.name, "values": value.tolist()}
    if type(value) in _MODEL_CLASSES.values():
        return {
            "$part": type(value).__name__,
            **{name: _serialize(field) for name, field in value._asdict().items()},
        }
    return [_serialize(item) for item in value] if isinstance(value, list) else value


def _restored(fields: dict) -> object:
    if "$dtype" in fields:
        return np.array(fields["values"], fields["$dtype"])
    return (
        _MODEL_CLASSES[fields.pop("$part")](**fields) if "$part" in fields else fields
    )


def load_or_fit_model[Model](
    spark: SparkSession, model_dir: str | None, name: str, fit: Callable[[], Model]
) -> Model:
    """Load the model saved as ``name`` in ``model_dir``, or fit and save it if it does not exist.

    If ``model_dir`` is None, the model is fitted but not saved. Incomplete saves are ignored and nothing is ever
    overwritten: to refit, use a different directory.
    """
    if model_dir is None:
        return fit()
    if success_markers := glob_paths(spark, f"{model_dir}/{name}/*/_SUCCESS"):
        (row,) = (
            spark.read.schema(_SCHEMA)
            .parquet(success_markers[0].removesuffix("/_SUCCESS"))
            .collect()
        )
        return json.loads(row.model, object_hook=_restored)
    model = fit()
    writer = (
        create_small_df(spark, _SCHEMA, [(json.dumps(_serialize(model)),)])
        .coalesce(1)
        .write
    )
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.parquet(f"{model_dir}/{name}/{uuid.uuid4().hex[:8]}")
    return model
