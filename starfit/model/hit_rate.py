"""Ranking metrics for top-k recommendations over the full catalog, evaluated on held-out items that users liked.

A low rating error does not guarantee good rankings, so the model is compared with a most-rated-items baseline.
"""

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, log2, try_divide

from starfit.concurrency import run_concurrently
from starfit.model.rating_model import FittedTerms
from starfit.model.recommend import Recommender, top_k_unrated
from starfit.operators.joins import lookup_join
from starfit.operators.splits import stack
from starfit.sources.scratch import materialize

MIN_LIKED_RATING = 4.0


def compute_ranking_metrics(
    model: FittedTerms,
    movies: DataFrame,
    train: DataFrame,
    held_out: DataFrame,
    k: int = 10,
) -> DataFrame:
    """Compute precision, recall and NDCG at ``k`` per ``model_name``: 'most_rated', 'baseline' and 'personalized'.

    A user *likes* an item if they rated it at least :data:`MIN_LIKED_RATING` in ``held_out`` and never rated it in
    ``train``, the model's training ratings. Recommendations exclude the items a user rated in ``train``. Metrics are
    averaged over the ``n_users`` with at least one liked item, and are null if there are no such users. ``n_hits``
    counts the liked items that were recommended.
    """
    join_keys = ["user_id", "item_id"]
    highly_rated = (
        held_out.where(col("rating") >= MIN_LIKED_RATING).select(*join_keys).distinct()
    )
    liked = materialize(
        highly_rated.join(train.select(*join_keys).distinct(), join_keys, "left_anti")
    )
    users = materialize(liked.groupBy("user_id").agg(count("*").alias("n_liked")))
    rated = materialize(
        lookup_join(train, users, ["user_id"])
        .where("n_liked > 0")
        .select(*join_keys)
        .distinct()
    )
    recommender = Recommender(model, movies, users, k)
    n_users = users.count()

    def evaluate(recommendations: DataFrame) -> DataFrame:
        # Each metric is a sum over a user's hits, so the mean can be computed without rows for users with no hits.
        ideal_dcgs = lit(
            list(accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1)))
        )
        normalized_gain = (
            1
            / log2(col("place") + 1)
            / ideal_dcgs[least("n_liked", lit(k)).cast("int") - 1]
        )
        hit_contributions = {
            "precision": lit(1 / k),
            "recall": 1 / col("n_liked"),
            "ndcg": normalized_gain,
        }
        means = (
            try_divide(coalesce(F.sum(contribution), lit(0.0)), lit(n_users)).alias(
                f"{name}_at_{k}"
            )
            for name, contribution in hit_contributions.items()
        )
        hits = (
            recommendations.select(*join_keys, "place")
            .join(liked, join_keys)
            .join(users, "user_id")
        )
        return hits.agg(
            lit(n_users).cast("long").alias("n_users"),
            count("*").alias("n_hits"),
            *means,
        )

    most_rated, baseline, personalized = run_concurrently(
        movies.sparkSession,
        lambda: evaluate(
            top_k_unrated(
                model.effects("item"), [-col("n"), "item_id"], users, rated, k
            )
        ),
        lambda: evaluate(recommender.baseline(exclude=rated)),
        lambda: evaluate(recommender.personalized(exclude=rated)),
    )
    metrics = stack(
        "model_name",
        most_rated=most_rated,
        baseline=baseline,
        personalized=personalized,
    )
    return metrics.select("model_name", *baseline.columns)
