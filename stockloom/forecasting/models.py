"""Save and load fitted models alongside their output tables."""

from pyspark.ml import PipelineModel

from stockloom.sources.tables import TableSet


def save_model(tables: TableSet, name: str, model: PipelineModel) -> None:
    """Save a model to a new folder. It becomes the current version of `name` on the next commit."""
    folder = tables.new_folder(name)
    model.save(f"{tables.root}/{folder}")
    tables.marks[name] = folder


def load_model(tables: TableSet, name: str) -> PipelineModel | None:
    """Load the current version of the named model, or return None if it has not been trained."""
    return (
        PipelineModel.load(f"{tables.root}/{tables.marks[name]}")
        if name in tables.marks
        else None
    )
