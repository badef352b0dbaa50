"""Tests for serving saved models: experiments, specific users and model promotion. All ratings are synthetic."""

import sys

import pytest

from starfit.model.parameters import DEFAULT_PARAMETERS
from starfit.plans.promotion import ModelStore, retrain_and_promote
from starfit.plans.tuning import TuningRun
from starfit.queries.serving import serve_preset_run
from starfit.sources.snapshots import open_latest_snapshot, open_snapshot
from starfit.sources.tables import FEED_SCHEMA
from tests import by_hand
from tests.small_tables import make_feed_message
from tests.support import assert_rows

HISTORY = [(user, item, 2.0, 0) for user in range(3) for item in range(3)]


def feed(older_rating: float, latest_rating: float) -> list[tuple]:
    """Build a feed of nine duplicated messages, an invalid one, and two recent ones (one from an unknown user)."""
    messages = [
        make_feed_message(index, index // 3, index % 3, older_rating, 10**6)
        for index in range(9)
    ] * 2
    return [
        *messages,
        make_feed_message(9, 0, 0, 9.0, 10**8),
        make_feed_message(10, 0, 0, latest_rating, 10**7),
        make_feed_message(11, 7, 0, 3.0, 10**7),
    ]


def test_better_model_is_promoted_unless_run_is_interrupted(
    spark, table, catalog, tmp_path, monkeypatch
):
    store = ModelStore(spark, str(tmp_path))
    movies_df = catalog({0: "Drama"})
    rejected_report = retrain_and_promote(
        store, table(HISTORY), table(feed(4.0, 2.0), FEED_SCHEMA), movies_df
    )
    assert_rows(
        rejected_report,
        [("current", 9, 1, 1, 0.0, True), ("retrained", 18, 1, 1, 1.0, False)],
    )
    assert store.published().n == 9

    args = store, table(HISTORY), table(feed(4.0, 4.0), FEED_SCHEMA), movies_df
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(ModelStore, "promote", lambda *_: sys.exit())
        retrain_and_promote(*args)
    assert store.published().effects("item").count() == 3 and store.published().n == 9

    expected_report = [
        ("current", 9, 1, 1, 2.0, False),
        ("retrained", 18, 1, 1, 1.0, True),
    ]
    assert_rows(retrain_and_promote(*args), expected_report)
    assert store.published().n == 18 and len(list((tmp_path / "models").iterdir())) == 3

    # Retries are idempotent: they write nothing, so they do not undo a rollback either.
    for n_published in (18, 9):
        paths_before = set(tmp_path.rglob("*"))
        assert_rows(
            retrain_and_promote(store, table(HISTORY[::-1]), *args[2:]), expected_report
        )
        assert (
            set(tmp_path.rglob("*")) == paths_before
            and store.published().n == n_published
        )
        store.promote(open_snapshot(spark, f"{tmp_path}/models/v000001"))


def test_experiment_is_served_with_its_presets_and_rejects_stale_model(
    spark, standard, tmp_path
):
    serve_preset_run(spark, standard, str(tmp_path))
    report = open_latest_snapshot(spark, f"{tmp_path}/report")
    reported_params = {
        row.param_name: row.param_value
        for row in report.table("parameters").where("rmse IS NULL").collect()
    }
    presets = {
        "item_lambda": 2,
        "user_lambda": 4.75,
        "genre_lambda": 10,
        "time_window": 1920,
        "loess_span": 0.1,
    }
    assert reported_params == presets | {"seed": 3}
    assert [path.name for path in (tmp_path / "sweeps").iterdir()] == [
        "user_genre_lambda"
    ]

    train, _ = by_hand.split(by_hand.Tables(standard).dev, 9, "validation:3")
    items = by_hand.fit_reference_term(
        by_hand.fit(train, before="item"), "item", 2
    ).drop_duplicates("item_id")
    top_items = by_hand.rank_by_score(items, items.b_item, "item_id")[:10].round(3)
    assert_rows(
        report.table("items_regularized").select("item_id", "effect"),
        zip(top_items.item_id, top_items.b_item),
    )

    run = TuningRun(spark, str(tmp_path))
    run.sweep(DEFAULT_PARAMETERS)
    with pytest.raises(FileNotFoundError, match="stale"):
        run.model()
