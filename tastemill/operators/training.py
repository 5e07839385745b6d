"""Fit factor models, one per segment, in a single run of alternating least squares (ALS).

Each consumer or product is treated as a separate entity in each segment. Segments are therefore
disjoint, so one joint fit is equivalent to fitting each separately, and the number of Spark jobs
does not grow with the number of segments.

The objective matches MLlib's ALS, but that implementation does not suit these ratings: it holds
all ratings of a product in one task, cannot take pre-aggregated repeated ratings, requires 32-bit
ids, and does not support warm starts.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.kernels.equations import consumer_vectors, product_equations, solve_sums
from tastemill.kernels.ratings import Kernel
from tastemill.operators.least_squares import (
    EQUATION_COLUMNS,
    solve,
    with_model_gram,
    with_unrated_pairs,
)
from tastemill.operators.model import FactorModel, ModelSettings
from tastemill.operators.rating_blocks import PAIRS_PER_BLOCK, RatingBlocks
from tastemill.sources.workspace import checkpoint

ITERATIONS_PER_CHECKPOINT = 5
INIT_SPREAD = 0.3


def fit(
    pairs: DataFrame,
    keys: Sequence[str] = (),
    settings: ModelSettings = ModelSettings(),
) -> FactorModel:
    """Fit one model per value of ``keys`` on the output of ``aggregate_rating_pairs``."""
    return TrainingSet(pairs, keys).fit(settings)


class TrainingSet:
    """Rating pairs, partitioned once into ``RatingBlocks`` for reuse across iterations and fits."""

    def __init__(
        self,
        pairs: DataFrame,
        keys: Sequence[str] = (),
        block_pairs: int = PAIRS_PER_BLOCK,
    ) -> None:
        self._keys = list(keys)
        self._blocks = RatingBlocks(pairs, keys, block_pairs)
        self.catalog = self._blocks.catalog

    def fit(self, settings: ModelSettings = ModelSettings()) -> FactorModel:
        """Fit the models from a random initialization, producing float32 vectors."""

        def checkpoint_as_float32(vectors: DataFrame) -> DataFrame:
            return checkpoint(
                vectors.withColumn("features", vectors.features.cast("array<float>"))
            )

        products = self._blocks.requests.withColumn(
            "features", _initial_vector(settings)
        )
        for iteration in range(settings.iterations):
            if iteration and iteration % ITERATIONS_PER_CHECKPOINT == 0:
                products = checkpoint(products)
            products = self.iterate(products, settings)
        products = checkpoint_as_float32(products)
        consumers = checkpoint_as_float32(self.consumers(products, settings))
        return FactorModel(
            consumers, products.drop("blocks"), tuple(self._keys), settings
        )

    def random_start(self, settings: ModelSettings) -> DataFrame:
        """Return the initial vector that ``fit`` uses for each product."""
        return self.catalog.withColumn("features", _initial_vector(settings))

    def consumers(self, products: DataFrame, settings: ModelSettings) -> DataFrame:
        """Solve for the float64 consumer vectors, given a vector for each catalog product."""
        return self._consumers(self._values(products, settings), settings)

    def iterate(
        self,
        products: DataFrame,
        settings: ModelSettings,
        *,
        with_equations: bool = False,
    ) -> DataFrame:
        """Run one ALS iteration: solve for the consumers, then return the updated products."""
        block_inputs = self._values(products, settings)
        kernel = _make_kernel(product_equations, settings)
        output_cols = (
            [*EQUATION_COLUMNS, "features"]
            if with_equations or settings.implicit
            else ["features"]
        )
        schema = ", ".join(f"{name} array<double>" for name in output_cols)
        solver = partial(
            solve_sums,
            rank=settings.rank,
            regularisation=settings.regularisation,
            names=output_cols,
        )
        fitted = self._blocks.per_product(kernel, solver, block_inputs, schema)
        if settings.implicit:
            consumers = self._consumers(block_inputs, settings)
            fitted = solve(
                with_unrated_pairs(fitted, consumers, settings.rank, self._keys),
                settings,
            )
        return fitted if with_equations else fitted.drop(*EQUATION_COLUMNS)

    def _consumers(self, block_inputs: DataFrame, settings: ModelSettings) -> DataFrame:
        kernel = _make_kernel(consumer_vectors, settings)
        return self._blocks.per_consumer(kernel, block_inputs, "features array<double>")

    def _values(self, products: DataFrame, settings: ModelSettings) -> DataFrame:
        """Return the product vectors sent to blocks, with the Gram matrix appended if implicit."""
        if not settings.implicit:
            return products
        products = checkpoint(products)
        with_gram = with_model_gram(products, products, settings.rank, self._keys)
        return with_gram.withColumn("features", F.concat("features", "model_gram"))


def _initial_vector(settings: ModelSettings) -> Column:
    """Build a deterministic initial vector from the product id and the seed.

    The vectors are nearly parallel, so a fit learns each consumer's bias before their preferences.
    """
    hashes = (
        f"xxhash64(product_id, {settings.seed}, {i})" for i in range(1, settings.rank)
    )
    elements = [
        "1D",
        *(f"{hash_expr} * {INIT_SPREAD / 2**63}D" for hash_expr in hashes),
    ]
    return F.expr(f"array({', '.join(elements)})")


def _make_kernel(func: Callable, settings: ModelSettings) -> Kernel:
    reg_param = settings.regularisation
    return partial(
        func, rank=settings.rank, regularisation=reg_param, implicit=settings.implicit
    )
