"""Model datasets: the train/test split, a sample for plots and the encoded feature matrix."""

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from aerolake.models.encoding import (
    VECTOR,
    build_encoder,
    describe_features,
    encode,
    feature_names,
)
from aerolake.models.inputs import DELAY_TARGET, LABEL, MODEL_INPUTS, SEED
from aerolake.models.splits import (
    is_train,
    select_modelling_rows,
    random_order,
    split_at_random,
)
from aerolake.models.training import needs_bins, spread_over_tasks
from aerolake.plans.features.matrix import load_or_build_features
from aerolake.sources.tables import InputData, read_table
from aerolake.sources.warehouse import Warehouse

ENCODING = "models/encoding"
ENCODED_FLIGHTS = "flights_encoded"

_DATASET_COLUMNS = ("flight_id", "flight_date", *MODEL_INPUTS, DELAY_TARGET)
# All feature table columns read by ``build_model_dataset``.
DATASET_SOURCE_COLUMNS = (*_DATASET_COLUMNS, "cancelled_flag", "air_time_mins")


def build_model_dataset(
    features: DataFrame,
    split: Callable[[DataFrame], DataFrame] | None = split_at_random,
) -> DataFrame:
    """Select the modelling rows with their inputs, targets and an optional ``split`` column.

    Data for Spark ML is copied into a fixed partition layout. Larger tables are read in place.
    """
    df = select_modelling_rows(features).select(*_DATASET_COLUMNS, LABEL)
    df = split(df) if split else df
    train_df = df.filter(is_train()) if split else df
    return df if needs_bins(train_df) else spread_over_tasks(df)


def stratified_split(
    spark: SparkSession, data: InputData, *, seed: int = SEED
) -> DataFrame:
    """Assign modelling rows to a reproducible 80/20 train/test split, stratified by label."""
    df = select_modelling_rows(read_table(spark, data, "flights_raw"))
    return split_at_random(df.select("flight_id", LABEL), seed)


def sample_for_explanation(
    spark: SparkSession, data: InputData, *, size: int = 2000, seed: int = SEED
) -> DataFrame:
    """Draw a reproducible uniform sample of the modelling rows, small enough to plot."""
    return (
        select_modelling_rows(read_table(spark, data, "flights_raw"))
        .select("flight_id", "flight_date", "airline_code", "origin_airport", LABEL)
        .orderBy(*random_order(seed))
        .limit(size)
    )


def encode_features(
    spark: SparkSession, data: InputData, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Fit the feature encoder on all modelling rows, then save the encoder and the encoded rows.

    Returns one row per encoded feature, with the center and spread used to scale it.
    """
    warehouse = Warehouse.open(spark, data, warehouse_dir)
    df = select_modelling_rows(load_or_build_features(warehouse, data))
    feature_stats = warehouse.write(f"{ENCODING}/description", describe_features(df))
    encoder_path = warehouse.path(f"{ENCODING}/encoder")
    build_encoder(feature_stats).write().overwrite().save(encoder_path)
    encoder = PipelineModel.load(encoder_path)
    warehouse.write_note(f"{ENCODING}/card", {"feature_names": feature_names(encoder)})
    encoded_df = encode(encoder, df).select("flight_id", VECTOR, DELAY_TARGET, LABEL)
    warehouse.write(ENCODED_FLIGHTS, encoded_df)
    return feature_stats
