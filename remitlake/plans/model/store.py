"""Saving, loading and applying models."""

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitlake.sources.versions import VersionStore


class ModelStore(VersionStore):
    """Versioned storage for a model and its preprocessing stages. Loads the latest version."""

    def save(self, model: PipelineModel) -> None:
        self.publish(model.save, self.version_folder(self.next_version()))

    def load(self) -> PipelineModel:
        return PipelineModel.load(self.version_folder(self.next_version() - 1))

    def load_or_train(self, train_fn: Callable[[], PipelineModel]) -> PipelineModel:
        if not self.versions():
            self.save(train_fn())
        return self.load()


class EmptyTrainingSetError(ValueError):
    """Raised when there are no training examples."""


def require_examples(train_df: DataFrame) -> DataFrame:
    """Return ``train_df``, or raise :class:`EmptyTrainingSetError` if it is empty."""
    if train_df.isEmpty():
        raise EmptyTrainingSetError("there are no transfers to learn from")
    return train_df


def with_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add a ``probability`` column with the model's predicted probability of fraud."""
    fraud_probability = vector_to_array(F.col("probability"))[1]
    return model.transform(df).select(
        *df.columns, fraud_probability.alias("probability")
    )
