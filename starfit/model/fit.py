"""Fitting and tuning the additive model.

::

    prediction = mu + item + user + genres + user-with-genres + time bucket + item popularity

The terms are fitted once, left to right, each on what the earlier ones leave unexplained. The first five are one
computation with different keys: count (``n``) and add up (``total``) the residuals per key, put those sums on the
key's ratings, and take ``total / (n + shrinkage)``. The sixth is a smoothed curve.

The two terms that depend on the user share one shuffle of the ratings (see :mod:`starfit.model.user_sums`). The
other sums are combined before their shuffle and then looked up. Held-out rows travel along without entering any
sum, so they are scored by the time the fit is done.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, wraps

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr

from starfit.functions.scores import number
from starfit.functions.times import time_bucket
from starfit.model.parameters import DEFAULT_PARAMETERS, GRIDS, validate_parameters
from starfit.model.rating_model import (
    REGULARIZED_TERMS,
    TERM_KEYS,
    RatingModel,
    terms_up_to,
)
from starfit.model.user_sums import (
    ItemTerm,
    UserSums,
    find_hot_users,
    sum_by_user,
    sum_within_users,
)
from starfit.operators import sweeps
from starfit.operators.joins import lookup_join
from starfit.operators.loess import Loess
from starfit.operators.moments import (
    held_out_rmse,
    aggregate_moments,
    prefix_sum_columns,
    shrunk_mean,
    aggregate_sums,
)
from starfit.operators.partitions import is_deterministic
from starfit.operators.skew import HotKeys, KeySample
from starfit.sources.scratch import materialize
from starfit.sources.tables import RATING_COLUMNS

_ALL_ROWS, _HELD_OUT_ROWS = "true", "held_out"


@dataclass(frozen=True)
class Choice:
    """The outcome of a sweep: the best candidate, its held-out error and the whole curve."""

    value: float
    rmse: float | None
    curve: DataFrame


def _once_per_term(method: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Like ``cached_property``, for a table that exists once for each term of a fit and any further arguments."""

    @wraps(method)
    def cached(fit: "ModelFit", term: str, *more: str) -> DataFrame:
        if term not in fit._terms:
            raise ValueError(
                f"this fit ends at {fit._terms[-1]}; {term} needs the catalog and a later last_term"
            )
        key = (method.__name__, term, *more)
        if key not in fit._tables:
            fit._tables[key] = method(fit, term, *more)
        return fit._tables[key]

    return cached


class ModelFit:
    """The model's stages on one set of usable ratings. A stage runs when it is first needed, and only once.

    :param ratings: the rows to fit on. If they have a flag ``held_out``, as ``Split.rows`` do, the flagged rows enter
        no effect and serve to measure errors. A key that occurs only among them adds 0.
    :param movies: the catalog. Without it, only the item and user terms can be fitted.
    :param presets: parameter values to use as they are. Every other parameter is tuned on the held-out rows, on
        top of the earlier terms. Pass ``{}`` to tune them all.
    :param grids: the candidates for each tuned parameter.
    :param last_term: the last term that will be asked for. A fit that stops before ``user_genre`` is much cheaper.
    :param item_sums: per ``item_id``, the count ``n`` and the ``total`` of its fitted ratings, if they are at hand.
    """

    def __init__(
        self,
        ratings: DataFrame,
        movies: DataFrame | None = None,
        presets: Mapping[str, float] = DEFAULT_PARAMETERS,
        grids: Mapping[str, Sequence[float]] = GRIDS,
        last_term: str = "popularity",
        item_sums: DataFrame | None = None,
    ):
        flag = "held_out" if "held_out" in ratings.columns else "false AS held_out"
        self.ratings = ratings.selectExpr(*RATING_COLUMNS, flag)
        self.movies = movies
        self._terms = terms_up_to(last_term)
        if movies is None:
            self._terms = [term for term in self._terms if term in terms_up_to("user")]
        self._presets = validate_parameters(presets)
        self._grids, self._item_sums = grids, item_sums
        self._choices: dict[str, Choice] = {}
        self._tables: dict[tuple[str, ...], DataFrame] = {}

    @cached_property
    def totals(self) -> Row:
        """``n``, the number of fitted rows, and ``mu``, their mean rating."""
        return self._item_ratings.selectExpr(
            "coalesce(sum(n), 0) AS n", "try_divide(sum(total), sum(n)) AS mu"
        ).first()

    @property
    def mu(self) -> float | None:
        """The mean rating; ``None`` without ratings."""
        return self.totals.mu

    @property
    def parameters(self) -> dict[str, float]:
        """All six parameters, preset or tuned."""
        return {name: self.parameter(name) for name in DEFAULT_PARAMETERS}

    @property
    def tuned_names(self) -> list[str]:
        """The parameters that are not preset."""
        return [name for name in DEFAULT_PARAMETERS if name not in self._presets]

    def parameter(self, name: str) -> float:
        """A parameter's preset value, or else its tuned value."""
        return self._presets[name] if name in self._presets else self.tune(name).value

    def curve(self, name: str) -> DataFrame:
        """Held-out error of every candidate for a parameter; see :mod:`starfit.operators.sweeps`."""
        grid = self._grids[name]
        if name == "time_window":
            return sweeps.window_curve(self.residuals("user_genre"), grid)
        if name == "loess_span":
            return sweeps.span_curve(self.count_moments, self.popularity_smoother, grid)
        return sweeps.shrinkage_curve(
            self._sweep_input(name.removesuffix("_lambda"), _HELD_OUT_ROWS), grid
        )

    def shared_lambda_curve(self, grid: Sequence[float]) -> DataFrame:
        """Held-out error of the simpler model with only item and user terms, both shrunk by the same candidate."""
        return sweeps.shared_shrinkage_curve(self._sweep_input("item", _ALL_ROWS), grid)

    def tune(self, name: str) -> Choice:
        """Run a parameter's sweep and pick the first candidate with the lowest error."""
        if name not in self._choices:
            self.restore(name, self.curve(name))
        return self._choices[name]

    def restore(self, name: str, curve: DataFrame) -> None:
        """Take a parameter's choice from its curve, for instance one that an earlier run saved."""
        points = curve.toArrow()
        [best] = points.filter(points["is_best"]).to_pylist()
        self._choices[name] = Choice(
            best["candidate"], best["rmse"], curve.sparkSession.createDataFrame(points)
        )

    def tuned_rmse(self, name: str) -> float | None:
        """The lowest error in a parameter's sweep; ``None`` for a preset parameter."""
        return None if name in self._presets else self.tune(name).rmse

    @_once_per_term
    def sums(self, term: str) -> DataFrame:
        """Per key of one of the first five terms, ``n`` and the ``total`` of what the earlier terms leave."""
        match term:
            case "item":
                return self._item_ratings.withColumn(
                    "total", col("total") - col("n") * number(self.mu)
                )
            case "user" if "user_genre" in self._terms:
                return self._by_user.users.selectExpr(
                    "user_id", "user_n AS n", "user_total AS total"
                )
            case "user" if "genre" in self._terms:
                return _extract_user_totals(self._sums_within("user", "genres"))
            case "user" if ("_sums_within", "user", "item_id") in self._tables:
                return _extract_user_totals(self._sums_within("user", "item_id"))
            case "genre" if "user_genre" not in self._terms:
                pairs = self._with_effect(
                    self._sums_within("user", "genres"), "user"
                ).groupBy("genres")
                return materialize(
                    pairs.agg(
                        expr("sum(n) AS n"), expr("sum(total - n * b_user) AS total")
                    )
                )
            case "user_genre":
                pairs = self._join_sums(
                    self._with_effect(self._by_user.pairs, "user"), "genre"
                )
                pairs = _subtract_user_and_genre_effects(
                    self._with_effect(pairs, "genre")
                )
                return pairs.selectExpr(
                    "user_id",
                    "genres",
                    "user_genre_n AS n",
                    "user_genre_total AS total",
                )
            case _:
                return materialize(
                    aggregate_sums(self._input_of(term, _ALL_ROWS), *TERM_KEYS[term])
                )

    def effects(self, term: str) -> DataFrame:
        """A term's keys that have fitted rows, with their count ``n`` and their ``effect``."""
        if term == "popularity":
            return lookup_join(
                self.effects("item").drop("effect"), self._popularity_by_count, ["n"]
            )
        effect = shrunk_mean(self._shrinkage(term)).alias("effect")
        return self.sums(term).where("n > 0").select(*TERM_KEYS[term], "n", effect)

    def residuals(self, term: str) -> DataFrame:
        """Every row with the ``residual`` that ``mu`` and the terms up to ``term`` leave of its rating.

        Each of those terms adds its effect ``b_<term>``, and the first five their sums ``<term>_n``, ``<term>_total``.
        """
        return self._residuals(term, _ALL_ROWS)

    def cells(self) -> DataFrame:
        """Per fitted ``user_id`` and ``item_id``, the mean ``value`` that ``mu`` and their two effects leave."""
        pairs = self._with_effect(self._sums_within("user", "item_id"), "user")
        return pairs.where("n > 0").selectExpr(
            "user_id", "item_id", "total / n - b_user AS value"
        )

    def held_out_residuals(self, term: str) -> DataFrame:
        """The held-out rows of :meth:`residuals`. They are picked in the scan, so no lookup carries the others."""
        return self._residuals(term, _HELD_OUT_ROWS)

    def held_out_score(self) -> DataFrame:
        """The number ``n`` of held-out rows and the full model's ``rmse`` on them, without another pass over them."""
        smoothed = self._popularity_by_count.withColumnRenamed("n", "x")
        moments = lookup_join(self.count_moments, smoothed, ["x"]).fillna(
            0.0, ["effect"]
        )
        return moments.agg(
            expr("coalesce(sum(held_n), 0) AS n"), held_out_rmse("effect").alias("rmse")
        )

    @cached_property
    def count_moments(self) -> DataFrame:
        """Moments of what the first five terms leave, by ``x``: the number of fitted rows of the rating's item."""
        # The earlier effects are subtracted first, so that a shuffle by time carries one residual and not all of them.
        rows = self._input_of("time", _ALL_ROWS).selectExpr(
            "item_n AS x", "held_out", "residual", "time_bucket"
        )
        rows = self._with_effect(self._join_sums(rows, "time"), "time")
        return materialize(
            aggregate_moments(
                rows.withColumn("residual", expr("residual - b_time")), "x"
            )
        )

    @cached_property
    def popularity_smoother(self) -> Loess:
        """Smoother of the mean residual against the item's number of ratings."""
        return Loess(
            self.count_moments.where("n > 0").selectExpr("x", "total / n AS y")
        )

    def model(self) -> RatingModel:
        """Fit all six terms."""
        return RatingModel(
            self.mu,
            self.totals.n,
            self.parameters,
            {term: self.effects(term) for term in TERM_KEYS},
        )

    @_once_per_term
    def _residuals(self, term: str, wanted: str) -> DataFrame:
        # Spark pushes a filter down through lookups unless they are salted. Only then is a second chain of them needed.
        if (
            wanted != _ALL_ROWS
            and (every := self._tables.get(("_residuals", term, _ALL_ROWS))) is not None
        ):
            if is_deterministic(every):
                return every.where(wanted)
        if term == "popularity":
            smoothed = self._popularity_by_count.selectExpr(
                "n AS item_n", "effect AS b_popularity"
            )
            rows = lookup_join(
                self._residuals("time", wanted),
                smoothed,
                ["item_n"],
                self._samples[term],
            )
            rows = rows.fillna(0.0, ["b_popularity"])
        else:
            rows = self._with_effect(self._with_sums(term, wanted), term)
        return self._with_residual(rows, terms_up_to(term))

    @_once_per_term
    def _with_sums(self, term: str, wanted: str) -> DataFrame:
        """The ``wanted`` rows with the effects of the earlier terms and the sums of their key in this one."""
        match term:
            case "item":
                return self._join_sums(self.ratings.where(wanted), term)
            case "user" if "user_genre" in self._terms:
                return self._with_item_effect(self._by_user.ratings.where(wanted)).drop(
                    "item_stars"
                )
            case "user_genre":
                return _subtract_user_and_genre_effects(
                    self._residuals("genre", wanted)
                )
            case _:
                return self._join_sums(self._input_of(term, wanted), term)

    @_once_per_term
    def _sums_within(self, term: str, key: str) -> DataFrame:
        """The sums of the user term, divided further by ``key``."""
        return sum_within_users(
            self.ratings, key, self._bulk_accounts, self._item_term(key), self.totals.n
        )

    def _input_of(self, term: str, wanted: str) -> DataFrame:
        """The ``wanted`` rows with the keys of a term and the residual that the earlier terms leave."""
        rows = self._residuals(terms_up_to(term)[-2], wanted)
        return self._with_time_bucket(rows) if term == "time" else rows

    def _sweep_input(self, term: str, wanted: str) -> DataFrame:
        rows = self._with_residual(
            self._with_sums(term, wanted), terms_up_to(term)[:-1]
        )
        return rows.selectExpr(
            "user_id",
            "held_out",
            "residual",
            f"{term}_n AS n",
            f"{term}_total AS total",
        )

    def _join_sums(self, rows: DataFrame, term: str) -> DataFrame:
        return lookup_join(
            rows,
            prefix_sum_columns(self.sums(term), f"{term}_"),
            TERM_KEYS[term],
            self._samples[term],
        )

    def _with_time_bucket(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            "time_bucket", time_bucket(col("ts"), self.parameter("time_window"))
        )

    @cached_property
    def _samples(self) -> dict[str, KeySample]:
        """Where each term's hot keys are sought: always in a scan of the ratings, never behind a chain of lookups."""
        plain = KeySample(self.ratings)
        by_time = KeySample(self.ratings, self._with_time_bucket)
        by_item = KeySample(
            self.ratings, lambda sampled: self._join_sums(sampled, "item")
        )
        return {
            "item": plain,
            "user": plain,
            "genre": by_item,
            "time": by_time,
            "popularity": by_item,
        }

    def _with_effect(self, rows: DataFrame, term: str) -> DataFrame:
        return rows.withColumn(
            f"b_{term}", shrunk_mean(self._shrinkage(term), f"{term}_")
        )

    def _with_residual(self, rows: DataFrame, terms: Sequence[str]) -> DataFrame:
        effects = expr(" + ".join(f"b_{term}" for term in terms) or "0")
        return rows.withColumn("residual", col("rating") - number(self.mu) - effects)

    def _shrinkage(self, term: str) -> float:
        return self.parameter(f"{term}_lambda") if term in REGULARIZED_TERMS else 0

    @cached_property
    def _item_ratings(self) -> DataFrame:
        """Per item, ``n`` and the ``total`` of its plain ratings, and its ``genres`` if a term needs them."""
        sums = self._item_sums
        if sums is None:
            sums = aggregate_sums(
                self.ratings.withColumnRenamed("rating", "residual"), "item_id"
            )
        if "genre" in self._terms:
            sums = sums.join(self.movies.select("item_id", "genres"), "item_id", "left")
        return materialize(sums)

    @cached_property
    def _by_user(self) -> UserSums:
        """The rows carry their item's plain total ``item_stars``, which compresses far better than a centered one."""
        carried = ("item_n", "item_stars", "genres")
        return sum_by_user(
            self.ratings, self._bulk_accounts, self._item_term(*carried), self.totals.n
        )

    @cached_property
    def _bulk_accounts(self) -> HotKeys:
        return find_hot_users(self._samples["user"], self.totals.n)

    def _item_term(self, *carried: str) -> ItemTerm:
        items = self._with_item_effect(
            self._item_ratings.withColumnsRenamed(
                {"n": "item_n", "total": "item_stars"}
            )
        )
        return ItemTerm(
            self.mu, items.select(*dict.fromkeys(["item_id", *carried, "b_item"]))
        )

    def _with_item_effect(self, rows: DataFrame) -> DataFrame:
        centered = rows.withColumn(
            "item_total", col("item_stars") - col("item_n") * number(self.mu)
        )
        return self._with_effect(centered, "item")

    @cached_property
    def _popularity_by_count(self) -> DataFrame:
        smoothed = self.popularity_smoother.at_points([self.parameter("loess_span")])
        return materialize(smoothed.selectExpr("x AS n", "fitted AS effect"))


def _extract_user_totals(pairs: DataFrame) -> DataFrame:
    return materialize(
        pairs.where("opens_user").selectExpr(
            "user_id", "user_n AS n", "user_total AS total"
        )
    )


def _subtract_user_and_genre_effects(rows: DataFrame) -> DataFrame:
    """The sums per user and genres are taken before those two terms are known, and both are constant within them."""
    return rows.withColumn(
        "user_genre_total", expr("user_genre_total - user_genre_n * (b_user + b_genre)")
    )
