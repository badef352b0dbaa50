"""User fold-in: refit only the user and user-genre terms from new ratings, keeping the rest of the model frozen."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from starfit.functions.scores import number
from starfit.model.rating_model import RatingModel
from starfit.operators.joins import lookup_join
from starfit.operators.moments import shrunk_mean
from starfit.operators.skew import KeySample
from starfit.sources.scratch import COMPACT, materialize


class FoldIn:
    """Fits users against a model's ``mu``, item effects and genre effects, using the model's shrinkage parameters."""

    def __init__(self, model: RatingModel, movies: DataFrame):
        items = model.effects("item").selectExpr("item_id", "effect AS b_item")
        genres = model.effects("genre").selectExpr("genres", "effect AS b_genre")
        items = lookup_join(
            items.join(movies.select("item_id", "genres"), "item_id", "left"),
            genres,
            ["genres"],
        )
        self._model = model
        self._genres = genres
        self._items = materialize(items.where("b_genre IS NOT NULL"))

    def of_known_items(self, rows: DataFrame) -> DataFrame:
        """Filter to rows whose item the model can score, adding the item's ``genres``, ``b_item`` and ``b_genre``."""
        return lookup_join(rows, self._items, ["item_id"]).where("b_item IS NOT NULL")

    def refit(self, ratings: DataFrame) -> RatingModel:
        """Return a copy of the model that contains only the users in ``ratings``, whether new or existing.

        Each input row holds the count ``n`` and ``total`` of the ratings for a ``user_id`` and ``item_id``. Unknown
        items are dropped. Refitting on the model's own training ratings reproduces the original effects.
        """
        residual_total = F.sum(
            col("total") - col("n") * (number(self._model.mu) + col("b_item"))
        ).alias("total")
        by_user_genre = self.of_known_items(ratings).groupBy("user_id", "genres")
        pairs = materialize(
            by_user_genre.agg(F.sum("n").alias("n"), residual_total), options=COMPACT
        )
        user_sums = pairs.groupBy("user_id").agg(
            F.sum("n").alias("n"), F.sum("total").alias("total")
        )
        user_effects = self._effects(user_sums, "user", "user_id")
        sample = KeySample(pairs)
        pairs = lookup_join(
            pairs,
            user_effects.selectExpr("user_id", "effect AS b_user"),
            ["user_id"],
            sample,
        )
        pairs = lookup_join(pairs, self._genres, ["genres"], sample)
        user_genre_sums = pairs.withColumn(
            "total", expr("total - n * (b_user + b_genre)")
        )
        user_tables = {
            "user": user_effects,
            "user_genre": self._effects(
                user_genre_sums, "user_genre", "user_id", "genres"
            ),
        }
        return replace(self._model, tables=self._model.tables | user_tables)

    def _effects(self, sums: DataFrame, term: str, *keys: str) -> DataFrame:
        effect = shrunk_mean(self._model.parameter(f"{term}_lambda")).alias("effect")
        return materialize(sums.select(*keys, "n", effect), options=COMPACT)
