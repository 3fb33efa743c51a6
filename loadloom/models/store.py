"""Model storage schema: network weights plus the metadata needed to prepare inputs and unscale predictions."""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_remove,
    array_size,
    coalesce,
    lit,
    map_keys,
    struct,
)

from loadloom.models.network import TRAINABLE_PARAMS
from loadloom.settings import TARGET
from loadloom.sources.inputs import LAYERS_TYPE
from loadloom.sources.table import Table

LAYER_PARAMS = (*TRAINABLE_PARAMS, "run_mean", "run_var")

MODEL_COLUMNS = {
    "series": "string",
    "candidate": "int",
    "feature_names": "array<string>",
    "scalers": "map<string, struct<center: double, scale: double>>",
    "layers": LAYERS_TYPE,
    "recipe": "struct<hidden: array<int>, rate: double, dropout: double, epochs: int, batch_size: int, seed: bigint>",
    "n_train": "bigint",
    "n_batches": "int",
    "loss_curve": "array<double>",
    "n_holdout": "bigint",
    "holdout_mse": "double",
    "saved_at": "timestamp_ltz",
}


@dataclass(frozen=True)
class Recipe:
    """Network architecture and training hyperparameters. Dropout applies to every hidden layer but the first."""

    hidden: tuple[int, ...] = (512, 256, 128, 64)
    rate: float = 0.001
    dropout: float = 0.2
    epochs: int = 70
    batch_size: int = 512
    seed: int = 42

    def __post_init__(self):
        if self.epochs < 1 or self.batch_size < 2 or not 0 <= self.dropout < 1:
            raise ValueError(
                f"need an epoch, two rows per batch and a dropout from 0 to below 1: {self}"
            )

    def column(self) -> Column:
        fields = {**asdict(self), "hidden": list(self.hidden)}
        return struct(*(lit(value) for value in fields.values())).cast(
            MODEL_COLUMNS["recipe"]
        )


# For jobs that fit or refit many models as an intermediate step. Has under 1% of the default's weights.
COMPACT_CONFIG = Recipe(hidden=(32, 16))


def conform_to_model_schema(df: DataFrame) -> DataFrame:
    """Cast a DataFrame to the model store schema, filling missing columns with nulls."""
    return df.selectExpr(
        *(
            f"CAST({name if name in df.columns else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in MODEL_COLUMNS.items()
        )
    )


def open_model_store(spark: SparkSession, path: str) -> Table:
    """Open the model table, keyed by series. An upsert replaces the model, scalers and losses together."""
    return Table(spark, path, key=["series"])


def scaled_feature_names() -> Column:
    """Return the feature names in a row's `scalers`, in order."""
    return array_remove(map_keys("scalers"), TARGET)


def has_required_features(available_features: Column) -> Column:
    """Check that all of a row's `feature_names` are available. False if either array is null."""
    return coalesce(
        array_size(array_except("feature_names", available_features)) == 0, lit(False)
    )


def count_layer_params(
    layer: Column, param_names: tuple[str, ...] = LAYER_PARAMS
) -> Column:
    """Count the elements in the given parameter arrays of a layer."""
    return sum(
        coalesce(array_size(layer[name]), lit(0)).cast("bigint") for name in param_names
    )


def count_trainable_params() -> Column:
    """Count the trainable parameters in a row's `layers`."""
    return aggregate(
        "layers",
        lit(0).cast("bigint"),
        lambda acc, layer: acc + count_layer_params(layer, TRAINABLE_PARAMS),
    )
