"""Train, validation and holdout splits of ratings that avoid cold starts."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import every, lit

from starfit.operators.joins import lookup_join
from starfit.operators.sampling import stratified_sample
from starfit.operators.skew import KeySample
from starfit.sources.scratch import materialize
from starfit.sources.tables import RATING_COLUMNS

DEFAULT_SEED = 1
HOLDOUT_ONE_IN = 10
HOLDOUT_SALT = "holdout:1"
# Sampling 1/9 of the remaining 90% makes the validation set the same size as the holdout.
VALIDATION_ONE_IN = 9


@dataclass(frozen=True)
class Split:
    """Ratings split into training rows and held-out rows.

    ``sampled`` has a ``held_out`` flag. It is false for rows moved back to the training set because their user or
    item has no unsampled rating.
    """

    unsampled: DataFrame
    sampled: DataFrame

    @property
    def rows(self) -> DataFrame:
        """All ratings, with the ``held_out`` flag."""
        return self.unsampled.selectExpr("*", "false AS held_out").unionByName(
            self.sampled
        )

    @property
    def kept(self) -> DataFrame:
        """The training rows."""
        return self.unsampled.unionByName(self.returned)

    @property
    def returned(self) -> DataFrame:
        """The sampled rows moved back to the training set to avoid cold starts."""
        return self.sampled.where("NOT held_out").drop("held_out")

    @property
    def held_out(self) -> DataFrame:
        """The rows held out for evaluation."""
        return self.sampled.where("held_out").drop("held_out")


def union_with_held_out_flag(train_df: DataFrame, held_out_df: DataFrame) -> DataFrame:
    """Union stored training and held-out sets, adding a ``held_out`` flag as in :attr:`Split.rows`."""
    return train_df.selectExpr("*", "false AS held_out").unionByName(
        held_out_df.selectExpr("*", "true AS held_out")
    )


def warm_start_split(
    ratings: DataFrame, one_in: int, salt: str, later_salts: Sequence[str] = ()
) -> Split:
    """Hold out a :func:`stratified_sample` in which every user and item also appears in the training rows."""
    flagged_df = stratified_sample(ratings, one_in, salt, later_salts)
    id_cols = ("user_id", "item_id")
    output_cols = flagged_df.drop("stratum", "sampled").columns
    grouped_by_id = flagged_df.groupingSets([[key] for key in id_cols], *id_cols)
    cold_ids_df = materialize(
        grouped_by_id.agg(every("sampled").alias("cold")).where("cold")
    )

    sampled_df = flagged_df.where("sampled")
    key_sample = KeySample(sampled_df)
    for key in id_cols:
        sampled_df = lookup_join(
            sampled_df,
            cold_ids_df.selectExpr(key, f"cold AS {key}_cold"),
            [key],
            key_sample,
        )
    sampled_df = sampled_df.selectExpr(
        *output_cols, "user_id_cold IS NULL AND item_id_cold IS NULL AS held_out"
    )
    return Split(
        flagged_df.where("NOT sampled").select(*output_cols), materialize(sampled_df)
    )


def holdout_split(ratings: DataFrame) -> Split:
    """Split ratings into the development set (``kept``) and final holdout. Takes no seed, so experiments share it."""
    return warm_start_split(ratings, HOLDOUT_ONE_IN, HOLDOUT_SALT)


def validation_split(dev_df: DataFrame, seed: int = DEFAULT_SEED) -> Split:
    """Split a development set into the training set (``kept``) and the validation set."""
    return warm_start_split(dev_df, VALIDATION_ONE_IN, _validation_salt(seed))


def nested_splits(
    ratings: DataFrame, seed: int = DEFAULT_SEED
) -> tuple[Split, DataFrame]:
    """Return the development set's :func:`validation_split` and the holdout, materializing the ratings only once."""
    outer_split = warm_start_split(
        ratings, HOLDOUT_ONE_IN, HOLDOUT_SALT, [_validation_salt(seed)]
    )
    return validation_split(outer_split.kept, seed), outer_split.held_out.select(
        *RATING_COLUMNS
    )


def train_validation_holdout_split(
    ratings: DataFrame, seed: int = DEFAULT_SEED
) -> dict[str, DataFrame]:
    """Split ratings roughly 80/10/10 into ``train``, ``validation`` and ``holdout``, without cold starts."""
    inner_split, holdout_df = nested_splits(ratings, seed)
    return {
        "train": inner_split.kept,
        "validation": inner_split.held_out,
        "holdout": holdout_df,
    }


def stack(label_col: str, **dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, recording each one's keyword name in the column ``label_col``."""
    return reduce(
        DataFrame.unionByName,
        (df.withColumn(label_col, lit(name)) for name, df in dfs.items()),
    )


def _validation_salt(seed: int) -> str:
    return f"validation:{seed}"
