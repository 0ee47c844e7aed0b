"""The classifier as a ``pyspark.ml`` estimator, for use with parameter grids and evaluators."""

from collections import defaultdict
from collections.abc import Iterator, Sequence

from pyspark import keyword_only, ml
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelmill.functions import inference, pictures, scores
from pixelmill.model import Model, RateSchedule
from pixelmill.operators.dataset import packed_examples
from pixelmill.operators.staging import stage
from pixelmill.plans.training import Recipe, RunSettings, train
from pixelmill.schemas import TRAIN
from pixelmill.sources.models import load_models, save_model
from pixelmill.sources.tables import read_table


def _make_param(name, doc, converter):
    return Param(Params._dummy(), name, doc, converter)


class GatedClassifierModel(ml.Model, MLReadable, MLWritable):
    """Adds ``logits`` and ``prediction`` to an image table; both are null for an invalid image.

    Supports standard ML pipeline persistence, storing its tensors in a ``model_params`` table.
    """

    def __init__(self, model: Model):
        super().__init__()
        self.model = model

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves the stage's metadata and tensors."""
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader that loads a model saved with ``write``."""
        return _ModelReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        valid_image = F.when(pictures.is_valid(F.col("image")), F.col("image"))
        scored_df = dataset.withColumn(
            "logits", inference.logits(valid_image, self.model)
        )
        # Spark's evaluators expect the predicted class as a double.
        return scored_df.withColumn(
            "prediction", scores.prediction(F.col("logits")).cast("double")
        )


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path):
        super().saveImpl(path)
        save_model(self.sparkSession, path, self.instance.model)


class _ModelReader(DefaultParamsReader):
    def load(self, path):
        (model,) = load_models(read_table(self.sparkSession, path, "model_params"))
        uid = self.loadMetadata(path, self.sparkSession)["uid"]
        return GatedClassifierModel(model)._resetUid(uid)


class GatedClassifier(ml.Estimator):
    """Trains the gated classifier on the training split of an image table."""

    widths = _make_param(
        "widths", "output channels of each block", TypeConverters.toListInt
    )
    branches = _make_param(
        "branches", "of each block, or one for all", TypeConverters.toListInt
    )
    numClasses = _make_param(
        "numClasses", "labels run from 0 to below this", TypeConverters.toInt
    )
    dropout = _make_param(
        "dropout", "share of values dropped in training", TypeConverters.toFloat
    )
    learningRate = _make_param(
        "learningRate", "Adam's starting rate", TypeConverters.toFloat
    )
    epochs = _make_param(
        "epochs", "passes over the train examples", TypeConverters.toInt
    )
    batchSize = _make_param(
        "batchSize", "images that are normalised together", TypeConverters.toInt
    )
    batchesPerUpdate = _make_param(
        "batchesPerUpdate", "batches per update", TypeConverters.toInt
    )
    updatesPerRound = _make_param(
        "updatesPerRound", "updates computed at once", TypeConverters.toInt
    )
    seed = _make_param(
        "seed", "fixes weights, order, augmentation and dropout", TypeConverters.toInt
    )

    @keyword_only
    def __init__(self, **params):
        super().__init__()
        self._setDefault(
            widths=list(Recipe.widths),
            branches=[Recipe.branches],
            numClasses=Recipe.n_classes,
            dropout=Recipe.dropout,
            learningRate=RateSchedule.start,
            epochs=RunSettings.epochs,
            batchSize=RunSettings.batch_size,
            batchesPerUpdate=RunSettings.batches_per_update,
            updatesPerRound=RunSettings.updates_per_round,
            seed=0,
        )
        self._set(**params)

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict]
    ) -> Iterator[tuple[int, GatedClassifierModel]]:
        """Fit one model per parameter map.

        Models with the same class count and run settings are trained together.
        """
        groups_by_n_classes = defaultdict(lambda: defaultdict(dict))
        for index, params in enumerate(paramMaps):
            settings, recipe = self.copy(params)._setup()
            groups_by_n_classes[recipe.n_classes][settings][index] = recipe
        fitted_models = []
        for n_classes, groups in groups_by_n_classes.items():
            with stage(packed_examples(dataset, TRAIN, n_classes)) as train_data:
                for settings, group in groups.items():
                    recipes = {
                        f"candidate{index}": recipe for index, recipe in group.items()
                    }
                    runs = train(train_data, recipes, settings, watch=()).values()
                    fitted_models += zip(
                        group, (GatedClassifierModel(run.model) for run in runs)
                    )
        return iter(fitted_models)

    def _fit(self, dataset: DataFrame) -> GatedClassifierModel:
        return next(self.fitMultiple(dataset, [{}]))[1]

    def _setup(self):
        get = self.getOrDefault
        sizes = (get("epochs"), get("batchSize"), get("batchesPerUpdate"))
        settings = RunSettings(
            get("seed"), *sizes, updates_per_round=get("updatesPerRound")
        )
        widths = tuple(get("widths"))
        branches = tuple(get("branches"))
        branches = branches[0] if len(branches) == 1 else branches
        schedule = RateSchedule(get("learningRate"))
        n_classes = get("numClasses")
        recipe = Recipe(
            widths, get("dropout"), schedule, branches=branches, n_classes=n_classes
        )
        return settings, recipe
