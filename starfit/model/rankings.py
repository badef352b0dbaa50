"""Rankings derived from a fit: the top items overall and the top users per genre."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bround, col

from starfit.model.fit import ModelFit
from starfit.model.rating_model import TERM_KEYS, FittedTerms
from starfit.operators.joins import with_catalog
from starfit.operators.moments import shrunk_mean
from starfit.operators.ranking import (
    order_by_score_desc,
    rank_all,
    top_k,
    top_k_per_group,
)

FAN_GENRES = ("Drama", "Comedy")


def compare_shrinkage(fit: ModelFit, term: str, **shrinkages: float) -> DataFrame:
    """Return a term's keys with ``n``, ``residual_sum`` and one named effect column for each of ``shrinkages``."""
    effects = (
        shrunk_mean(shrinkage).alias(name) for name, shrinkage in shrinkages.items()
    )
    sums = fit.sums(term).where("n > 0")
    return sums.select(
        *TERM_KEYS[term], "n", col("total").alias("residual_sum"), *effects
    )


def top_items(
    fit: ModelFit, movies: DataFrame, regularized: bool, k: int = 10
) -> DataFrame:
    """Return the ``k`` items with the largest effect, rounded to three decimals if regularized and two otherwise."""
    items = compare_shrinkage(
        fit, "item", effect=fit.parameter("item_lambda") if regularized else 0
    )
    ranked_items = with_catalog(
        top_k(items, order_by_score_desc("effect", "item_id"), k), movies
    )
    return ranked_items.select(
        "place",
        "item_id",
        "title",
        "n",
        bround("effect", 3 if regularized else 2).alias("effect"),
    )


def rank_shift(fit: ModelFit) -> DataFrame:
    """Return each item's rank by raw and by regularized effect, and the ``places_gained`` through regularization."""
    items = compare_shrinkage(
        fit, "item", raw=0, regularized=fit.parameter("item_lambda")
    ).drop("residual_sum")
    for effect in ("raw", "regularized"):
        items = rank_all(
            items, order_by_score_desc(effect, "item_id"), f"place_{effect}"
        ).drop(effect)
    return items.selectExpr("*", "place_raw - place_regularized AS places_gained")


def top_users_by_genre(
    model: FittedTerms, genres: Sequence[str] = FAN_GENRES, k: int = 10
) -> DataFrame:
    """Return the ``k`` users with the largest user-genre effect for each of ``genres``, matched as whole strings."""
    user_genre_effects = model.effects("user_genre").where(col("genres").isin(*genres))
    top_users = top_k_per_group(
        user_genre_effects, ["genres"], order_by_score_desc("effect", "user_id"), k
    )
    return top_users.select("genres", "place", "user_id", "n", "effect")
