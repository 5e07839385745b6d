"""Update a saved model with new ratings by fold-in or warm-start training."""

from dataclasses import replace
from hashlib import sha256
from posixpath import join

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.digests import checksum_agg
from tastemill.functions.segments import GENERAL
from tastemill.operators.joins import lookup
from tastemill.operators.least_squares import fit_side
from tastemill.operators.model import FactorModel, ModelSettings
from tastemill.operators.pairs import aggregate_segment_pairs
from tastemill.operators.training import TrainingSet
from tastemill.sources import files
from tastemill.sources.models import save_model
from tastemill.sources.tables import write_table
from tastemill.sources.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    observe_metrics,
)


def fold_in(
    model: FactorModel, side: str, rated_events: DataFrame, output_dir: str
) -> DataFrame:
    """Add missing general-segment vectors for ``side``, and save the models to ``output_dir``.

    Each new ``consumer`` or ``product`` is fitted against the other side's saved vectors. Existing
    vectors are unchanged. Returns the new vectors as 64-bit floats, with ``rating_rows``.
    """
    sides = model.sides()
    existing_df = sides[side]
    join_keys = [*model.keys, f"{side}_id"]
    general_factors = {
        name: factors_df.filter(GENERAL.matches()) for name, factors_df in sides.items()
    }
    unmatched_df = lookup(
        aggregate_segment_pairs(rated_events, [GENERAL]),
        general_factors.pop(side),
        join_keys,
        "left_anti",
    )
    (fixed_df,) = general_factors.values()
    fitted_df = checkpoint(
        fit_side(unmatched_df, f"{side}_id", fixed_df, model.settings, model.keys)
    )
    factors_df = fitted_df.select(
        *join_keys, F.col("features").cast(existing_df.schema["features"].dataType)
    )
    sides[side] = existing_df.unionByName(factors_df, allowMissingColumns=True)
    save_model(
        replace(model, consumers=sides["consumer"], products=sides["product"]),
        output_dir,
    )
    return fitted_df


def refit(
    pairs: DataFrame,
    start: DataFrame,
    output_dir: str,
    settings: ModelSettings = ModelSettings(),
) -> FactorModel:
    """Fit one model to the rating pairs, warm-started from ``start``; other products start at zero.

    The model is saved to ``<output_dir>/model``. Each completed iteration is checkpointed in
    ``output_dir`` under a hash of the ratings, initial vectors and settings. A call with the same
    inputs resumes from those checkpoints; different inputs restart training.
    """
    spark = pairs.sparkSession
    pairs, pairs_observation = observe_metrics(
        pairs, digest=checksum_agg(pairs.columns)
    )
    training_set = TrainingSet(pairs)
    start = start.select("product_id", "features")
    start, start_metrics = checkpoint_with_metrics(
        start, digest=checksum_agg(start.columns)
    )
    input_hash = sha256(
        repr((pairs_observation.get, start_metrics, settings)).encode()
    ).hexdigest()[:16]

    initial_df = lookup(training_set.catalog, start, ["product_id"], "left")
    zero_vector = F.array_repeat(F.lit(0.0), settings.rank)
    products_df = initial_df.withColumn("features", F.coalesce("features", zero_vector))
    for iteration in range(1, settings.iterations + 1):
        previous_df = products_df
        path = join(output_dir, "iterations", input_hash, str(iteration))
        if files.exists(spark, path):
            products_df = spark.read.parquet(path)
        else:
            # Drop the block assignments, since a retry may partition the data differently.
            products_df = write_table(
                training_set.iterate(previous_df, settings).drop("blocks"), path
            )
    model = FactorModel(
        training_set.consumers(previous_df, settings), products_df, settings=settings
    )
    return save_model(model, join(output_dir, "model"))
