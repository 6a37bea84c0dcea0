"""Training, scoring and persistence for the three unsupervised models and their anomaly thresholds."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wiresift.functions.expressions import columns, literal
from wiresift.models.autoencoder import Autoencoder, AutoencoderSettings
from wiresift.models.isolation_forest import NUM_TREES, IsolationForest
from wiresift.models.kmeans import KMeans
from wiresift.models.matrix import Matrix
from wiresift.models.search import fit_best_clustering
from wiresift.operators.quantiles import compute_quantiles
from wiresift.operators.sampling import SEED
from wiresift.schemas import DETECTOR_SCORES, PREDICTION
from wiresift.session import run_concurrently
from wiresift.storage import materialize, read_json, write_json

MODEL_CLASSES = {
    "isolation_forest": IsolationForest,
    "kmeans": KMeans,
    "autoencoder": Autoencoder,
}
CONTAMINATION = 0.1
ERROR_PERCENTILE = 0.95


@dataclass(frozen=True)
class TrainingSettings:
    """Training configuration. ``tuned`` maps model names to tuned hyperparameters that override their defaults.

    The autoencoder averages its weights across ``shards`` partitions; see ``training.sharded_epochs``.
    """

    contamination: float = CONTAMINATION
    trees: int = NUM_TREES
    k_min: int = 2
    k_max: int = 10
    epochs: int = AutoencoderSettings.epochs
    seed: int = SEED
    tuned: Mapping[str, Mapping[str, Any]] = field(default_factory=dict)
    shards: int | None = None


def _fit_forest(matrix: Matrix, settings: TrainingSettings) -> IsolationForest:
    tuned = settings.tuned.get("isolation_forest")
    if not tuned:
        return IsolationForest.fit(matrix, settings.trees, seed=settings.seed)
    return IsolationForest.fit(
        matrix,
        tuned["n_estimators"],
        tuned["tree_rows"],
        tuned["max_features"],
        settings.seed,
    )


def _fit_kmeans(matrix: Matrix, settings: TrainingSettings) -> KMeans:
    tuned = settings.tuned.get("kmeans")
    if not tuned:
        return fit_best_clustering(
            matrix, settings.k_min, settings.k_max, settings.seed
        )
    return KMeans.fit(
        matrix, tuned["n_clusters"], tuned["n_init"], tuned["max_iter"], settings.seed
    )


def _fit_autoencoder(matrix: Matrix, settings: TrainingSettings) -> Autoencoder:
    params = settings.tuned.get("autoencoder") or {"epochs": settings.epochs}
    return Autoencoder.fit(
        matrix, AutoencoderSettings(**params), settings.seed, settings.shards
    )


FITTERS = {
    "isolation_forest": _fit_forest,
    "kmeans": _fit_kmeans,
    "autoencoder": _fit_autoencoder,
}


@dataclass(frozen=True)
class UnsupervisedModels:
    """Fitted models and their anomaly thresholds.

    The isolation forest flags a flow as anomalous (-1) if its score is strictly below the threshold. The
    autoencoder flags it if its reconstruction error is strictly above the threshold.
    """

    models: dict[str, Any]
    thresholds: dict[str, float]
    parameters: dict[str, Any]

    @classmethod
    def fit(
        cls,
        matrix: Matrix,
        settings: TrainingSettings = TrainingSettings(),
        names: Sequence[str] = tuple(MODEL_CLASSES),
    ) -> tuple["UnsupervisedModels", DataFrame]:
        """Fit the named models concurrently and return them with the predictions used to set their thresholds."""
        fitted = run_concurrently(
            matrix.spark,
            *(lambda name=name: FITTERS[name](matrix, settings) for name in names),
        )
        models = cls(
            dict(zip(names, fitted)),
            {},
            vars(settings) | {"tuned": dict(settings.tuned)},
        )
        scores = materialize(models._scores(matrix.frame))
        probabilities = {
            "isolation_forest": settings.contamination,
            "autoencoder": ERROR_PERCENTILE,
        }
        score_cols = {
            name: column for name, column in DETECTOR_SCORES.items() if name in names
        }
        quantiles = compute_quantiles(
            scores, score_cols, [probabilities[name] for name in score_cols]
        )
        models = replace(
            models,
            thresholds={
                name: quantiles[name].quantile(probabilities[name])
                for name in score_cols
            },
        )
        return models, models._verdicts(scores)

    def _scores(self, df: DataFrame) -> DataFrame:
        scores = {}
        if forest := self.models.get("isolation_forest"):
            scores["isolation_forest_score"] = forest.score(df.sparkSession)
        if kmeans := self.models.get("kmeans"):
            scores["kmeans_cluster"] = kmeans.cluster()
        if autoencoder := self.models.get("autoencoder"):
            scores["autoencoder_reconstruction_error"] = (
                autoencoder.reconstruction_error()
            )
        return df.withColumns(scores).drop("features")

    def _verdicts(self, scores: DataFrame) -> DataFrame:
        anomaly_operators = {"isolation_forest": "<", "autoencoder": ">"}
        label_exprs = {
            name: f"if({DETECTOR_SCORES[name]} {anomaly_operators[name]} {literal(threshold)}, -1, 1)"
            for name, threshold in self.thresholds.items()
        }
        predictions = scores.withColumns(columns(**label_exprs))
        all_cols = predictions.columns
        return predictions.select(
            *(name for name in all_cols if name not in PREDICTION),
            *(name for name in PREDICTION if name in all_cols),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with anomaly labels, scores and the cluster ID in a batch or streaming DataFrame."""
        return self._verdicts(self._scores(df))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        for name, model in self.models.items():
            model.save(spark, f"{model_dir}/{name}.npz")
        metadata = {
            "models": list(self.models),
            "thresholds": self.thresholds,
            "parameters": self.parameters,
        }
        if autoencoder := self.models.get("autoencoder"):
            metadata["training_losses"] = autoencoder.history[:, 0].tolist()
        write_json(spark, f"{model_dir}/models.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "UnsupervisedModels":
        metadata = read_json(spark, f"{model_dir}/models.json")
        models = {
            name: MODEL_CLASSES[name].load(spark, f"{model_dir}/{name}.npz")
            for name in metadata["models"]
        }
        return cls(models, metadata["thresholds"], metadata["parameters"])
