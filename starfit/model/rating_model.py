"""Scoring, saving and loading a fitted model."""

from dataclasses import dataclass
from functools import reduce
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from starfit.functions.scores import number
from starfit.functions.times import time_bucket
from starfit.operators.joins import semi_join_prefilter, lookup_join
from starfit.operators.skew import KeySample
from starfit.sources.literal import create_literal_df
from starfit.sources.scratch import materialize
from starfit.sources.snapshots import Snapshot, open_latest_snapshot, publish_snapshot

# The terms in fitting order, each with its key columns.
TERM_KEYS = {
    "item": ["item_id"],
    "user": ["user_id"],
    "genre": ["genres"],
    "user_genre": ["user_id", "genres"],
    "time": ["time_bucket"],
    "popularity": ["item_id"],
}
REGULARIZED_TERMS = ("item", "user", "user_genre")
# Unseen user-genre pairs and time buckets are expected and default to 0. Unseen users, items or genres yield null.
_ZERO_IF_UNSEEN = ("user_genre", "time")


def terms_up_to(last_term: str) -> list[str]:
    """Return the terms in fitting order, up to and including ``last_term``."""
    terms = list(TERM_KEYS)
    return terms[: terms.index(last_term) + 1]


class FittedTerms(Protocol):
    """The interface for scoring and recommending, implemented by both a saved model and an in-progress fit."""

    @property
    def mu(self) -> float | None:
        """The mean rating."""

    def parameter(self, name: str) -> float:
        """Return the value of a parameter."""

    def effects(self, term: str) -> DataFrame:
        """Return a term's keys with their count ``n`` and their ``effect``."""


@dataclass(frozen=True)
class RatingModel:
    """A fitted model: the mean of ``n`` ratings, the parameters, and a table of keys, ``n`` and ``effect`` per term."""

    mu: float | None
    n: int
    parameters: dict[str, float]
    tables: dict[str, DataFrame]

    def parameter(self, name: str) -> float:
        """Return the value of a parameter."""
        return self.parameters[name]

    def effects(self, term: str) -> DataFrame:
        """Return a term's keys with their count ``n`` and their ``effect``."""
        return self.tables[term]

    def save(self, folder: str, **info: Any) -> Snapshot:
        """Publish the model to ``folder``. It replaces any previous version only once it is fully written."""
        metadata = {"mu": self.mu, "n": self.n, "parameters": self.parameters}
        return publish_snapshot(
            self.tables["item"].sparkSession, folder, self.tables, metadata | info
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RatingModel":
        """Load the latest model saved in ``folder``. A partially written model is never loaded."""
        return cls.of(open_latest_snapshot(spark, folder))

    @classmethod
    def of(cls, snapshot: Snapshot) -> "RatingModel":
        """Load the model from a specific snapshot."""
        tables = {term: snapshot.table(term) for term in TERM_KEYS}
        return cls(
            snapshot.info["mu"], snapshot.info["n"], snapshot.info["parameters"], tables
        )

    def as_table(self) -> DataFrame:
        """Return one row per model coefficient, with its ``term``, that term's keys, ``n`` and ``effect``."""
        mean_df = create_literal_df(
            self.tables["item"].sparkSession,
            [("mu", None, None, None, None, self.n, self.mu)],
            "term string, user_id bigint, item_id bigint, genres string, time_bucket bigint, n bigint, effect double",
        )
        term_dfs = (
            rows.withColumn("term", lit(term)) for term, rows in self.tables.items()
        )
        return reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            term_dfs,
            mean_df,
        )


class Scorer:
    """Predicts ratings with a model. The item-level tables are joined once and reused for every batch.

    :param movies: the catalog. Required if ``last_term`` is the genre term or a later one.
    :param last_term: use only the terms up to and including this one.
    """

    def __init__(
        self,
        model: FittedTerms,
        movies: DataFrame | None = None,
        last_term: str = "popularity",
    ):
        terms = terms_up_to(last_term)
        tables = {
            term: model.effects(term).selectExpr(
                *TERM_KEYS[term], f"effect AS b_{term}"
            )
            for term in terms
        }
        items = tables.pop("item")
        if "popularity" in terms:
            items = items.join(tables.pop("popularity"), "item_id")
        if "genre" in terms:
            items = materialize(
                items.join(movies.select("item_id", "genres"), "item_id", "full")
            )
        self._mu = model.mu
        self._items = items
        self._other_terms = tables
        self._effects = [f"b_{term}" for term in terms]
        self._time_window = model.parameter("time_window") if "time" in terms else None

    def predict(self, requests: DataFrame) -> DataFrame:
        """Add a ``b_<term>`` column per term, and the unclipped ``prediction``, to rows of user, item and timestamp.

        The prediction is null if the user or the item was not seen in training. Genres are looked up in the
        catalog unless ``requests`` already has a ``genres`` column.
        """
        keyed_requests = requests
        if self._time_window:
            keyed_requests = keyed_requests.withColumn(
                "time_bucket", time_bucket(col("ts"), self._time_window)
            )
        items = (
            self._items.drop("genres")
            if "genres" in keyed_requests.columns
            else self._items
        )
        sample = KeySample(keyed_requests)
        rows = lookup_join(keyed_requests, items, ["item_id"], sample)
        genre_sample = KeySample(
            keyed_requests,
            lambda sampled: lookup_join(sampled, items, ["item_id"], sample),
        )
        for term, table in self._other_terms.items():
            keys = TERM_KEYS[term]
            rows = lookup_join(
                rows,
                semi_join_prefilter(table, keyed_requests, keys),
                keys,
                genre_sample if "genres" in keys else sample,
            )
            if term in _ZERO_IF_UNSEEN:
                rows = rows.fillna({f"b_{term}": 0.0})
        prediction = number(self._mu) + expr(" + ".join(self._effects))
        return rows.select(
            *requests.columns, *self._effects, prediction.alias("prediction")
        )
