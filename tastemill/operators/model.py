"""Latent factor models: the dot product of consumer and product factors predicts a rating."""

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.arrays import dot
from tastemill.functions.segments import GENERAL
from tastemill.operators.joins import lookup
from tastemill.operators.scoring import top_matches
from tastemill.schema import LIST_SIZE, RECOMMENDATIONS_TYPE, SEGMENT_KEY


@dataclass(frozen=True)
class ModelSettings:
    """Training hyperparameters. The defaults are those used for production recommendations.

    ``regularisation`` is scaled by rating count. With ``implicit``, a rating r is treated as a
    preference of 1 with confidence 1 + r, rather than as a value to predict.
    """

    rank: int = 10
    iterations: int = 5
    regularisation: float = 0.01
    implicit: bool = False
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.rank, self.iterations, self.regularisation) <= 0:
            raise ValueError(
                f"rank, iterations and regularisation must be positive: {self}"
            )


@dataclass(frozen=True)
class FactorModel:
    """A set of independent factor models, identified by the ``keys`` columns.

    ``consumers`` and ``products`` contain the keys, an id and ``features``. In a newly fitted
    model they also contain ``rating_rows``, the number of ratings each vector was trained on.
    """

    consumers: DataFrame
    products: DataFrame
    keys: tuple[str, ...] = ()
    settings: ModelSettings = field(default_factory=ModelSettings)

    def sides(self) -> dict[str, DataFrame]:
        """Return the two factor DataFrames, keyed by ``consumer`` and ``product``."""
        return {"consumer": self.consumers, "product": self.products}

    def general(self) -> "FactorModel":
        """Select the general segment's model from models keyed by segment."""
        return replace(
            self,
            consumers=self.consumers.filter(GENERAL.matches()).drop(*SEGMENT_KEY),
            products=self.products.filter(GENERAL.matches()).drop(*SEGMENT_KEY),
            keys=tuple(key for key in self.keys if key not in SEGMENT_KEY),
        )

    def recommend(self, k: int = LIST_SIZE) -> DataFrame:
        """Return each consumer's top ``k`` ``recommendations``, including purchased products."""
        matched = top_matches(
            self.consumers, self.products, "product_id", k, keys=self.keys
        )
        return matched.withColumns(
            {
                "list_size": F.size("matches"),
                "recommendations": F.col("matches").cast(RECOMMENDATIONS_TYPE),
            }
        ).drop("matches")

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add the unclipped prediction, ``knows_consumer`` and ``knows_product`` to pairs.

        The prediction is null if the consumer or the product is missing from the model.
        """
        for side, factors in self.sides().items():
            join_keys = [*self.keys, f"{side}_id"]
            side_features = factors.select(
                *join_keys, F.col("features").alias(f"_{side}")
            )
            df = lookup(df, side_features, join_keys, "left")
        return df.withColumns(
            {
                output_col: dot("_consumer", "_product", self.settings.rank),
                "knows_consumer": F.col("_consumer").isNotNull(),
                "knows_product": F.col("_product").isNotNull(),
            }
        ).drop("_consumer", "_product")

    def vectors(self) -> DataFrame:
        """Return all factors in one DataFrame, with ``side`` and ``entity_id`` columns."""
        return union_sides(self.consumers, self.products)


def union_sides(consumers: DataFrame, products: DataFrame) -> DataFrame:
    """Union consumers and products, replacing their ids with ``side`` and ``entity_id``."""

    def with_side(df: DataFrame, side: str) -> DataFrame:
        return df.withColumnRenamed(f"{side}_id", "entity_id").withColumn(
            "side", F.lit(side)
        )

    return with_side(consumers, "consumer").unionByName(with_side(products, "product"))
