"""Save and load fitted models and benchmark indexes, so that later applications can score without refitting.

A saved model is a folder containing its arrays and a JSON manifest. Nothing is pickled, so loading a model does not
execute arbitrary code.
"""

from __future__ import annotations

import json
from dataclasses import fields
from functools import partial
from typing import Any, get_args

import numpy as np
from pyspark.sql import SparkSession

from studylake.llm.decontamination import BenchmarkIndex, MatchSettings
from studylake.llm.kneser_ney import KneserNey
from studylake.llm.language_id import Calibration, LanguageModels
from studylake.llm.mapped import ArrayFiles, HashTable
from studylake.llm.perplexity import WordModel
from studylake.llm.shards import Shards
from studylake.llm.toxicity import Curve, ExtremeValueLaw, Lexicon, ToxicityModel
from studylake.storage.location import Location

Model = WordModel | LanguageModels | ToxicityModel | BenchmarkIndex

# Bump this whenever a model's fields, hashing or array layout change.
FORMAT_VERSION = 2
_MANIFEST_FILE = f"model-{FORMAT_VERSION}.json"
_COMPONENT_TYPES = (
    Calibration,
    Curve,
    ExtremeValueLaw,
    HashTable,
    KneserNey,
    Lexicon,
    MatchSettings,
    Shards,
)
_TYPES_BY_NAME = {cls.__name__: cls for cls in (*get_args(Model), *_COMPONENT_TYPES)}


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save a model to a folder that does not already contain one.

    The manifest is written last, so an interrupted save can be retried.
    """
    folder = Location(spark, path)
    if folder.find("model-*.json"):
        raise FileExistsError(f"{path} holds a model already")
    (folder / _MANIFEST_FILE).create_text(
        json.dumps(model, default=partial(_described, folder))
    )


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model from a folder, which may have been moved since saving. It must be accessible to all executors."""
    folder = Location(spark, path)
    if not (folder / _MANIFEST_FILE).exists():
        raise FileNotFoundError(
            f"{path} holds no finished model of format {FORMAT_VERSION}"
        )
    return json.loads(
        (folder / _MANIFEST_FILE).read_text(), object_hook=partial(_restored, folder)
    )


def _described(folder: Location, part: Any) -> Any:
    if isinstance(part, ArrayFiles):
        return {"kind": "files", "name": part.copy_into(folder), "count": part.count}
    if isinstance(part, np.ndarray):
        return {"kind": "array", "type": part.dtype.str, "values": part.tolist()}
    if isinstance(part, np.generic):
        return part.item()
    if type(part) in _TYPES_BY_NAME.values():
        return {"kind": type(part).__name__} | {
            field.name: getattr(part, field.name) for field in fields(part)
        }
    raise TypeError(f"a {type(part).__name__} is no part of a model")


def _as_tuples(value: Any) -> Any:
    return tuple(map(_as_tuples, value)) if isinstance(value, list) else value


def _restored(folder: Location, part: dict[str, Any]) -> Any:
    kind = part.pop("kind")
    if kind == "files":
        return ArrayFiles((folder / part["name"]).uri, part["count"]).attached(
            folder.spark
        )
    if kind == "array":
        return np.array(part["values"], part["type"])
    return _TYPES_BY_NAME[kind](
        **{name: _as_tuples(value) for name, value in part.items()}
    )
