"""Versioned storage for MLlib models, using the same numbered directories as tables."""

from pyspark.ml.util import MLWritable

from cuadre.sources.folders import Folder
from cuadre.sources.warehouse import Warehouse


def save_model(warehouse: Warehouse, name: str, model: MLWritable) -> None:
    """Save a model as the next version of ``name``, committing it once the write completes."""
    path = warehouse.versions(name).next_path()
    model.save(path)
    Folder(warehouse.spark, path).mark("_SUCCESS")


def get_latest_model_path(warehouse: Warehouse, name: str) -> str:
    """Return the path of the latest committed version of a model."""
    paths = warehouse.versions(name).current_paths()
    if not paths:
        raise FileNotFoundError(f"no model has been stored in {warehouse.path(name)}")
    return paths[0]
