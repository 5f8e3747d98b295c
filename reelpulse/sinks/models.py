"""A store of fitted models: numbered versions in one folder.

A version appears once it is complete and never changes, so jobs that load it
by number always score alike, and a running stream can take up a new one
between two micro-batches.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from reelpulse.session import folder_names, move_folder

_LOADED: dict[tuple, PipelineModel] = {}
#: Loaded models that a session keeps for its next jobs.
MAX_LOADED = 8


def stored_versions(spark: SparkSession, store: str) -> list[int]:
    """The numbers of the versions in a store, in order."""
    return sorted(int(name.removeprefix("version=")) for name in folder_names(spark, store) if name.startswith("version="))


def store_model(spark: SparkSession, model: PipelineModel, store: str) -> int:
    """Save a model as the next version, from 1, and return its number."""
    unfinished = f"{store}/_unfinished-{uuid.uuid4().hex}"
    model.write().save(unfinished)
    version = max(stored_versions(spark, store), default=0) + 1
    move_folder(spark, unfinished, f"{store}/version={version}")
    return version


def load_model(spark: SparkSession, store: str, version: int | None = None) -> PipelineModel:
    """A stored version, or the newest. Each is read once in a session."""
    if version is None:
        versions = stored_versions(spark, store)
        if not versions:
            raise FileNotFoundError(f"no model is stored in {store}")
        version = versions[-1]
    key = (spark.sparkContext.applicationId, store, version)
    if key not in _LOADED:
        while len(_LOADED) >= MAX_LOADED:
            del _LOADED[next(iter(_LOADED))]
        _LOADED[key] = PipelineModel.load(f"{store}/version={version}")
    return _LOADED[key]
