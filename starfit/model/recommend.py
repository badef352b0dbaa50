"""Exact top-k recommendations for all users, without scoring every item for every user.

An item's *base score* (``merit``) is its item effect plus its genres effect. A user's *genre affinity* (``liking``)
adds the same amount to all items with one genres string, so those items form a *genre group* (``shelf``) whose order
is the same for everyone. A user's top ``k`` items are in the ``k`` groups with the highest-scoring first items. Those
are among the groups the user has interacted with and the top ``k`` remaining ones, so the cost scales with the number
of ratings rather than with users times items.

When the top items of all groups are small enough, they are broadcast and a single shuffle by user produces the
recommendations (see :mod:`starfit.model.shelf_heads`). The same search falls back to joins for users who exclude
nearly all of a group's top items, and for catalogs with too many groups.

Time and popularity terms are not used for recommendations.
"""

from collections.abc import Collection
from copy import copy
from functools import cached_property

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_or,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
)

from starfit.functions.scores import number, ticks
from starfit.model.rating_model import FittedTerms, Scorer
from starfit.model.shelf_heads import RECOMMENDATIONS_SCHEMA, GenreTopItems
from starfit.operators.joins import lookup_join, measured, bloom_prefilter
from starfit.operators.partitions import (
    explode_range,
    fits_broadcast,
    get_shuffle_partitions,
)
from starfit.operators.ranking import (
    Order,
    order_by_score_desc,
    rank_all,
    rank_per_group,
    top_k,
    top_k_per_group,
)
from starfit.operators.skew import KeySample
from starfit.sources.scratch import materialize

# The genre groups a user has interacted with are tracked in one bitmask per block (``aisle``) of this many groups.
_ITEM_BLOCK_SIZE = 64
# Candidates retained per genre group in addition to k, to allow for exclusions.
_EXTRA_CANDIDATES = 54
_MAX_TOP_ITEMS_BYTES = 32 << 20
# A single ranking shared by all users can afford more extra candidates.
_EXTRA_SHARED_CANDIDATES = 256
MAX_CATALOG_COPIES = 1000


class Recommender:
    """Generate rows of ``user_id``, ``place``, ``item_id``, ``title`` and ``prediction`` from a fitted model.

    :param movies: the catalog. Items whose genres the model has never seen have no prediction and are dropped.
    :param users: the ``user_id`` values to recommend for; defaults to every user known to the model.
    """

    def __init__(
        self,
        model: FittedTerms,
        movies: DataFrame,
        users: DataFrame | None = None,
        k: int = 10,
    ):
        self._model = model
        self._users = users
        self._k = k
        items = (
            model.effects("item")
            .selectExpr("item_id", "effect AS b_item")
            .join(movies, "item_id", "left")
        )
        items = lookup_join(
            items,
            model.effects("genre").selectExpr("genres", "effect AS b_genre"),
            ["genres"],
        )
        items = items.selectExpr(
            "item_id", "title", "genres", "b_item + b_genre AS merit"
        )
        self._items = materialize(items.where("merit IS NOT NULL"))

    def prepare(self) -> "Recommender":
        """Eagerly rank the catalog in the current scratch scope, so that :meth:`with_users_of` can reuse the result."""
        self._shelved.isEmpty()
        if self._shared_heads:
            self._head_positions.isEmpty()
        return self

    def with_users_of(self, model: FittedTerms) -> "Recommender":
        """Return a copy that uses ``model``, which may differ only in its user and user-genre terms."""
        recommender = copy(self)
        recommender._model = model
        return recommender

    def baseline(self, exclude: DataFrame | None = None) -> DataFrame:
        """Return the top items by base score, in the same order for all users, omitting the pairs in ``exclude``."""
        if exclude is None:
            global_top_k = (
                self._best_by_merit()
                .selectExpr("collect_list((place, item_id, title, merit))")
                .scalar()
            )
            recs = (
                self._user_levels()
                .withColumn("common", global_top_k)
                .selectExpr("user_id", "level", "inline(common)")
            )
        else:
            recs = top_k_unrated(
                self._items,
                order_by_score_desc("merit", "item_id"),
                self._user_levels(),
                exclude,
                self._k,
            )
        return recs.selectExpr(
            "user_id", "place", "item_id", "title", "level + merit AS prediction"
        )

    def personalized(self, exclude: DataFrame | None = None) -> DataFrame:
        """Return the top items by base score plus affinity, omitting ``user_id``, ``item_id`` pairs in ``exclude``."""
        if not self._shared_heads:
            return self._personalized_by_joins(exclude)
        if exclude is None:
            return self._personalized_from_heads(self._user_levels())

        excluded = lookup_join(
            exclude.select("user_id", "item_id"), self._head_positions, ["item_id"]
        )
        excluded = materialize(
            excluded.select("user_id", "shelf", "position").dropna().distinct()
        )
        fallback_users = (
            excluded.groupBy("user_id", "shelf")
            .count()
            .where(f"count > {_EXTRA_CANDIDATES}")
        )
        fallback_users = materialize(
            self._chosen(fallback_users.select("user_id").distinct())
        )
        if fallback_users.isEmpty():
            return self._personalized_from_heads(self._user_levels(), excluded)
        fallback = copy(self)
        fallback._users = fallback_users
        regular_users = self._user_levels().join(fallback_users, "user_id", "left_anti")
        return self._personalized_from_heads(regular_users, excluded).unionByName(
            fallback._personalized_by_joins(exclude)
        )

    def overlap(self) -> DataFrame:
        """Count users by the ``n_shared`` items on both their baseline and personalized lists, and identical lists."""
        baseline_ids = (
            self._best_by_merit()
            .selectExpr("sort_array(collect_list((place, item_id))).item_id")
            .scalar()
        )
        users = (
            self.personalized()
            .withColumn("common_place", array_position(baseline_ids, col("item_id")))
            .groupBy("user_id")
            .agg(
                expr("INT(count_if(common_place > 0)) AS n_shared"),
                expr("every(common_place = place) AS same"),
            )
        )
        return users.groupBy("n_shared").agg(
            count("*").alias("n_users"), count_if("same").alias("n_identical")
        )

    def reach(self) -> DataFrame:
        """Return ``n_users``, ``n_first`` and ``avg_place`` for every item in the personalized recommendations."""
        agg_exprs = (
            "count(*) AS n_users",
            "count_if(place = 1) AS n_first",
            "avg(place) AS avg_place",
        )
        return (
            self.personalized().groupBy("item_id", "title").agg(*map(expr, agg_exprs))
        )

    def _best_by_merit(self) -> DataFrame:
        return top_k(self._items, order_by_score_desc("merit", "item_id"), self._k)

    def _chosen(self, df: DataFrame) -> DataFrame:
        if self._users is None:
            return df
        if fits_broadcast(self._users.select("user_id")):
            return df.join(
                self._users.select("user_id"), "user_id", "left_semi"
            ).select(*df.columns)
        selected_users = self._users.selectExpr("user_id", "true AS chosen").distinct()
        return (
            lookup_join(df, selected_users, ["user_id"]).where("chosen").drop("chosen")
        )

    def _user_levels(self) -> DataFrame:
        level = number(self._model.mu) + col("effect")
        return self._chosen(
            self._model.effects("user").select("user_id", level.alias("level"))
        )

    @cached_property
    def _shelves(self) -> DataFrame:
        """Per genre group: its top ``k`` items (``front``), the best one's id and score, and its rank (``shelf``)."""
        groups = (
            top_k_per_group(
                self._items,
                ["genres"],
                order_by_score_desc("merit", "item_id"),
                self._k,
            )
            .groupBy("genres")
            .agg(
                expr(
                    "sort_array(collect_list(struct(place AS position, item_id, title, merit))) AS front"
                )
            )
            .selectExpr(
                "*", "front[0].item_id AS first_item", "front[0].merit AS first_merit"
            )
        )
        return rank_all(
            groups, order_by_score_desc("first_merit", "first_item"), "shelf"
        )

    @cached_property
    def _shelved(self) -> DataFrame:
        """Every item with its genre group (``shelf``) and its ``position`` within that group."""
        order = order_by_score_desc("merit", "item_id")
        return materialize(
            rank_per_group(self._with_shelf(self._items), ["shelf"], order, "position")
        )

    @cached_property
    def _heads(self) -> DataFrame:
        order = order_by_score_desc("merit", "item_id")
        depth = self._k + _EXTRA_CANDIDATES
        top_items = top_k_per_group(
            self._with_shelf(self._items), ["shelf"], order, depth
        )
        return materialize(top_items.withColumnRenamed("place", "position"))

    @cached_property
    def _head_positions(self) -> DataFrame:
        return materialize(self._heads.select("item_id", "shelf", "position"))

    @cached_property
    def _shared_heads(self) -> "Broadcast[ShelfHeads] | None":
        """A broadcast of each genre group's top items, or ``None`` if they exceed the size limit."""
        [n_bytes] = self._heads.selectExpr(
            "coalesce(sum(32 + coalesce(octet_length(title), 0)), 0)"
        ).first()
        if n_bytes > _MAX_TOP_ITEMS_BYTES:
            return None
        return self._heads.sparkSession.sparkContext.broadcast(
            GenreTopItems(self._heads.toArrow(), self._k)
        )

    def _personalized_from_heads(
        self, user_levels: DataFrame, excluded: DataFrame | None = None
    ) -> DataFrame:
        top_items = self._shared_heads
        rows = user_levels.selectExpr(
            "BIGINT(user_id) AS user_id",
            "0L AS shelf",
            "0 AS position",
            "level AS value",
        )
        rows = rows.union(
            self._likings(with_strays=True).selectExpr(
                "user_id", "shelf", "0", "liking"
            )
        )
        if excluded is not None:
            rows = rows.union(excluded.selectExpr("user_id", "shelf", "position", "0D"))
        # The input per user is much smaller than the output, so the partitions must not be coalesced by size.
        by_user = rows.repartition(
            get_shuffle_partitions(rows), "user_id"
        ).sortWithinPartitions("user_id")
        return by_user.mapInArrow(
            lambda batches: top_items.value.lists(batches), RECOMMENDATIONS_SCHEMA
        )

    def _personalized_by_joins(self, exclude: DataFrame | None) -> DataFrame:
        recs = (
            self._lists()
            if exclude is None
            else self._lists_without(exclude.select("user_id", "item_id"))
        )
        recs = recs.join(self._user_levels(), "user_id")
        return recs.selectExpr(
            "user_id", "place", "item_id", "title", "level + score AS prediction"
        )

    def _with_shelf(self, df: DataFrame) -> DataFrame:
        joined = lookup_join(df, self._shelves.select("genres", "shelf"), ["genres"])
        return joined.where("shelf IS NOT NULL").drop("genres")

    def _likings(self, with_strays: bool = False) -> DataFrame:
        """Return the selected users' genre affinities.

        ``with_strays`` allows Bloom filter false positives, which avoids shuffling all users' affinities for a join.
        """
        affinities = self._model.effects("user_genre")
        if (
            with_strays
            and self._users is not None
            and not fits_broadcast(self._users.select("user_id"))
        ):
            affinities = bloom_prefilter(affinities, self._users, ["user_id"])
        else:
            affinities = self._chosen(affinities)
        return self._with_shelf(affinities).selectExpr(
            "user_id", "shelf", "effect AS liking", "0L AS n_barred"
        )

    def _lists(self) -> DataFrame:
        return self._best_of(self._front_items(self._leading_shelves(self._likings())))

    def _lists_without(self, exclude: DataFrame) -> DataFrame:
        excluded = lookup_join(
            self._chosen(exclude), self._shelved.select("item_id", "shelf"), ["item_id"]
        )
        excluded = excluded.where("shelf IS NOT NULL").selectExpr(
            "user_id", "shelf", "0D AS liking", "1L AS n_barred"
        )
        sums = (F.sum(name).alias(name) for name in ("liking", "n_barred"))
        seen_groups = materialize(
            self._likings().unionByName(excluded).groupBy("user_id", "shelf").agg(*sums)
        )

        top_groups = materialize(self._leading_shelves(seen_groups))
        extra_candidates = self._items_among_barred(
            seen_groups, top_groups, self._shelved
        )
        eligible = extra_candidates.join(
            self._chosen(exclude).distinct(), ["user_id", "item_id"], "left_anti"
        )
        return self._best_of(self._front_items(top_groups).unionByName(eligible))

    def _best_of(self, candidates: DataFrame) -> DataFrame:
        return top_k_per_group(
            candidates, ["user_id"], order_by_score_desc("score", "item_id"), self._k
        )

    def _aisles_to_search(self, seen_groups: DataFrame) -> DataFrame:
        """Return the blocks holding each user's top ``k`` unseen groups, with a bitmask (``taken``) of the seen ones.

        The first block is enough for nearly all users. If it has fewer than ``k`` unseen groups, a user with ``d``
        seen groups gets enough blocks to cover ``d + k`` groups.
        """
        block_expr = f"(shelf - 1) DIV {_ITEM_BLOCK_SIZE} + 1 AS aisle"
        bit_expr = f"shiftleft(1L, INT((shelf - 1) % {_ITEM_BLOCK_SIZE})) AS bit"
        bits = seen_groups.selectExpr("user_id", block_expr, bit_expr)
        by_user = bits.union(
            self._user_levels().selectExpr("user_id", "1L", "0L")
        ).groupBy("user_id")
        agg_exprs = (
            "bit_or(IF(aisle = 1, bit, 0L)) AS taken",
            "count_if(bit != 0) AS n_touched",
        )
        first_block = materialize(by_user.agg(*map(expr, agg_exprs)))

        overflow_users = measured(
            first_block.where(f"bit_count(~taken) < {self._k}").drop("taken")
        )
        overflow_bits = bits.where("aisle > 1").join(
            overflow_users, "user_id", "left_semi"
        )
        bitmasks = overflow_bits.groupBy("user_id", "aisle").agg(
            bit_or("bit").alias("taken")
        )
        extra_blocks = explode_range(
            overflow_users,
            ceil((col("n_touched") + self._k) / _ITEM_BLOCK_SIZE),
            "aisle",
        ).where("aisle > 1")
        extra_blocks = extra_blocks.join(
            bitmasks, ["user_id", "aisle"], "left"
        ).selectExpr("user_id", "aisle", "coalesce(taken, 0L)")
        # The materialized rows are so compact that their scan has few tasks, each of which would explode too many groups.
        repartitioned = first_block.repartition(
            get_shuffle_partitions(first_block), "user_id"
        )
        return repartitioned.selectExpr("user_id", "1L AS aisle", "taken").union(
            extra_blocks
        )

    def _untouched_shelves(self, seen_groups: DataFrame) -> DataFrame:
        """Return a superset of each user's top ``k`` unseen genre groups."""
        last_bit = f"least(bit_count(taken) + {self._k}, {_ITEM_BLOCK_SIZE - 1})"
        unset_bits = f"filter(sequence(0, {last_bit}), bit -> getbit(taken, bit) = 0)"
        return (
            self._aisles_to_search(seen_groups)
            .selectExpr(
                "user_id", "aisle", f"explode(slice({unset_bits}, 1, {self._k})) AS bit"
            )
            .selectExpr(
                "user_id",
                f"(aisle - 1) * {_ITEM_BLOCK_SIZE} + bit + 1 AS shelf",
                "0D AS liking",
            )
        )

    def _leading_shelves(self, seen_groups: DataFrame) -> DataFrame:
        """Return each user's top ``k`` groups among those with no exclusions. ``floor`` is the k-th one's score."""
        candidates = (
            seen_groups.where("n_barred = 0")
            .drop("n_barred")
            .unionByName(self._untouched_shelves(seen_groups))
        )
        scored = (
            lookup_join(
                candidates,
                self._shelves.select("shelf", "first_item", "first_merit"),
                ["shelf"],
            )
            .where("first_item IS NOT NULL")
            .selectExpr(
                "user_id",
                "shelf",
                "liking",
                "first_item AS item_id",
                "first_merit + liking AS score",
            )
        )
        cutoff_expr = f"max(IF(place = {self._k}, score, NULL)) OVER (PARTITION BY user_id) AS floor"
        return self._best_of(scored).selectExpr(
            "user_id", "shelf", "liking", "place", cutoff_expr
        )

    def _front_items(self, top_groups: DataFrame) -> DataFrame:
        """Return candidate items from the top groups.

        Each higher-ranked group fills at least one slot, so the group at rank p contributes at most k - p + 1 items.
        """
        return (
            lookup_join(top_groups, self._shelves.select("shelf", "front"), ["shelf"])
            .selectExpr(
                "user_id",
                "liking",
                "floor",
                f"inline(slice(front, 1, {self._k + 1} - place))",
            )
            .transform(_score_candidates)
        )

    def _items_among_barred(
        self, seen_groups: DataFrame, top_groups: DataFrame, ranked_items: DataFrame
    ) -> DataFrame:
        """Return candidates from groups with exclusions, searching one position deeper per excluded item."""
        cutoffs = top_groups.where(f"place = {self._k}").select("user_id", "floor")
        groups = lookup_join(seen_groups.where("n_barred > 0"), cutoffs, ["user_id"])
        groups = lookup_join(
            groups,
            self._shelves.select("shelf", "first_merit"),
            ["shelf"],
            KeySample(seen_groups),
        )
        groups = materialize(
            groups.where(_meets_score_cutoff("first_merit")).drop("first_merit")
        )
        positions = explode_range(groups, col("n_barred") + self._k, "position")
        return (
            lookup_join(positions, ranked_items, ["shelf", "position"])
            .where("item_id IS NOT NULL")
            .transform(_score_candidates)
        )


def top_k_unrated(
    items: DataFrame, order: Order, users: DataFrame, rated: DataFrame, k: int
) -> DataFrame:
    """Return, for each row of ``users``, the top ``k`` ``items`` the user has not ``rated``, ranked by ``place``.

    All users share one ranking, so a user who rated ``d`` of its top items only needs the first ``d + k``. Ratings of
    lower-ranked items matter only for users who rated nearly all of the top ones.
    """
    ranked = rank_all(items, order, "position")
    rated = rated.select("user_id", "item_id")
    top_items = materialize(ranked.where(f"position <= {_EXTRA_SHARED_CANDIDATES + k}"))
    rated_top_items = _filter_rated_by_key(rated, top_items, "item_id")
    rated_counts = _with_rated_count(users, rated_top_items)
    recs = _top_k_unrated_within_depth(
        top_items,
        rated_counts.where(f"n_rated <= {_EXTRA_SHARED_CANDIDATES}"),
        rated_top_items,
        k,
    )
    fallback_users = materialize(
        rated_counts.where(f"n_rated > {_EXTRA_SHARED_CANDIDATES}").drop("n_rated")
    )
    if fallback_users.isEmpty():
        return recs
    fallback_rated = _filter_rated_by_key(rated, fallback_users, "user_id")
    return recs.unionByName(
        _top_k_unrated_within_depth(
            ranked, _with_rated_count(fallback_users, fallback_rated), fallback_rated, k
        )
    )


def _filter_rated_by_key(rated: DataFrame, selected: DataFrame, key: str) -> DataFrame:
    flagged_keys = selected.selectExpr(key, "true AS chosen")
    return materialize(
        lookup_join(rated, flagged_keys, [key])
        .where("chosen")
        .drop("chosen")
        .distinct()
    )


def _with_rated_count(users: DataFrame, rated: DataFrame) -> DataFrame:
    counts = rated.groupBy("user_id").agg(count("*").alias("n_rated"))
    return materialize(users.join(counts, "user_id", "left").fillna(0, ["n_rated"]))


def _top_k_unrated_within_depth(
    ranked: DataFrame, rated_counts: DataFrame, rated: DataFrame, k: int
) -> DataFrame:
    candidates = lookup_join(
        explode_range(rated_counts, col("n_rated") + k, "position"),
        ranked,
        ["position"],
    )
    unrated = candidates.where("item_id IS NOT NULL").join(
        rated, ["user_id", "item_id"], "left_anti"
    )
    return top_k_per_group(unrated, ["user_id"], ["position"], k).drop(
        "n_rated", "position"
    )


def score_catalog(
    model: FittedTerms, movies: DataFrame, user_ids: Collection[int]
) -> DataFrame:
    """Return the ``baseline`` and ``personalized`` predictions of every rated item for a small set of users."""
    if len(set(user_ids)) > MAX_CATALOG_COPIES:
        raise ValueError(
            f"the whole catalog is scored for {MAX_CATALOG_COPIES} users at most; use a Recommender"
        )
    user_id_col = explode(lit(sorted(set(user_ids))).cast("array<bigint>")).alias(
        "user_id"
    )
    items = model.effects("item").select("item_id").join(movies, "item_id", "left")
    scored = Scorer(model, movies, last_term="user_genre").predict(
        materialize(items.select(user_id_col, "*"))
    )
    predictions = (
        "prediction - b_user_genre AS baseline",
        "prediction AS personalized",
    )
    return scored.selectExpr("user_id", "item_id", "title", "genres", *predictions)


def _meets_score_cutoff(base_score_col: str) -> Column:
    """Check that a score reaches the user's cutoff (``floor``), if there is one.

    A user with ``k`` top groups already has ``k`` candidates, so nothing below the last of them can be recommended.
    """
    return isnull("floor") | (
        ticks(col(base_score_col) + col("liking")) >= ticks(col("floor"))
    )


def _score_candidates(items: DataFrame) -> DataFrame:
    return items.where(_meets_score_cutoff("merit")).selectExpr(
        "user_id", "item_id", "title", "merit + liking AS score"
    )
