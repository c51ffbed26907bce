"""Feature-set trials and season weights against Newton solutions over plainly built design matrices."""

from __future__ import annotations

import numpy as np
import pytest

from conftest import newton_solution
from uptake.plans import diagnostics, features, history, shift, trials
from uptake.schema import BASELINE_CATEGORIES, HORIZONS, LABELS, TAGS
from uptake.sources import load_sessions, read_table


def _indicators(values):
    return np.array([[float(v == each) for each in sorted(set(values), key=str)] for v in values])


def _blocks(spark, root):
    """Input blocks by name, a row per session: first those of train, then those of test, each by ID."""
    keys = ["is_train", "ID"]
    order = {"is_train": False, "ID": True}
    rates = [f"{e}_{TAGS[h]}_rate" for e in ("farmer", "trainer", "group") for h in HORIZONS]
    encoded = history.target_encoding(spark, root)
    tag = encoded.columns[0]
    encoded = encoded.toPandas()
    encoded["is_train"] = encoded[tag].isin([1, "train"]).astype(int)
    encoded = encoded.sort_values(keys, ascending=list(order.values()))
    terms = features.tfidf_features(spark, root).toPandas().sort_values(keys, ascending=list(order.values()))
    sessions = [t.toPandas().sort_values("ID") for t in load_sessions(spark, root, "train", "test")]
    topics = [1 if v is None else v.count(",") + 1 for t in sessions for v in t["topics_list"]]
    slots = features.one_hot_categories(spark, root).toPandas()
    slots["is_train"] = (slots["split"] == "train").astype(int)
    profile = []
    for c in BASELINE_CATEGORIES:
        own = slots[slots["column"] == c].sort_values(keys, ascending=list(order.values()))["slot"].to_numpy(float)
        profile.append(np.array([[float(v == s) for s in range(int(np.nanmax(own)) + 1)] for v in own]))
    calendar = diagnostics.session_calendar(spark, root).toPandas()
    calendar["is_train"] = (calendar["split"] == "train").astype(int)
    calendar = calendar.sort_values(keys, ascending=list(order.values()))
    second = np.concatenate([t["has_second_training"].fillna(0).to_numpy(float) for t in sessions])
    return sessions, {
        "history": encoded[["farmer_prior_count", *rates]].to_numpy(float),
        "topics": np.column_stack([topics, np.array(terms["tfidf"].tolist(), float)]),
        "profile": np.hstack(profile),
        "weekday": _indicators(calendar["weekday"].tolist()),
        "month": _indicators([None if v != v else v for v in calendar["month"].astype(float)]),
        "second": second[:, None],
    }


def _judge(p, y):
    pos, neg = np.round(p[y == 1], 12)[:, None], np.round(p[y == 0], 12)[None]
    auc = ((pos > neg) + 0.5 * (pos == neg)).mean() if len(pos) and neg.size else None
    return auc, -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trials_match_single_fits(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    (train, test), blocks = _blocks(spark, root)
    outcomes = read_table(spark, root, "test_outcomes").toPandas().set_index("ID")
    usual = ["history", "topics", "profile", "weekday"]
    sets = {"default": usual, "add_month": [*usual, "month"], "add_second": [*usual, "second"]}
    sets |= {f"no_{b}": [x for x in usual if x != b] for b in usual}
    got = {(r["trial"], r["horizon"]): r for r in trials.feature_set_trials(spark, root).collect()}
    assert set(got) == {(t, h) for t in sets for h in HORIZONS}
    judged = test["ID"].isin(outcomes.index).to_numpy()
    for h in HORIZONS:
        known = train[LABELS[h]].notna().to_numpy()
        y = train[LABELS[h]].to_numpy(float)[known]
        truth = outcomes.loc[test["ID"][judged], LABELS[h]].to_numpy(float)
        for name, used in sets.items():
            parts = []
            for b in used:
                x = blocks[b]
                fitted = x[: len(train)][known]
                if b in ("history", "topics"):
                    varies = fitted.max(axis=0) > fitted.min(axis=0)
                    x = (x[:, varies] - fitted[:, varies].mean(axis=0)) / fitted[:, varies].std(axis=0, ddof=1)
                parts.append(x)
            x = np.hstack(parts)
            beta = newton_solution(x[: len(train)][known], y)
            p = 1 / (1 + np.exp(-x[len(train) :][judged] @ beta[:-1] - beta[-1]))
            auc, loss = _judge(p, truth)
            assert got[name, h]["log_loss"] == pytest.approx(loss, rel=1e-6), (name, h)
            assert got[name, h]["auc"] == pytest.approx(auc, abs=1e-9), (name, h)


def test_rule_and_trials_can_be_replaced(spark, sf0001):
    no_trainers = lambda column: (not column.startswith("trainer"), "trainer")
    own = {"all": trials.Trial(), "bare": trials.Trial(without=("history", "topics", "profile", "weekday", "month", "second"))}
    assert {"has_second_training", "training_day_month"} <= trials.trial_columns(own["all"], no_trainers)
    assert not any(c.startswith("trainer") for c in trials.trial_columns(own["all"], no_trainers))
    assert trials.trial_columns(own["bare"], no_trainers) == set()
    tables = [*load_sessions(spark, sf0001), read_table(spark, sf0001, "test_outcomes")]
    got = {(r["trial"], r["horizon"]): r for r in trials.compare_feature_sets(*tables, own, no_trainers).collect()}
    assert set(got) == {(t, h) for t in own for h in HORIZONS}
    for h in HORIZONS:  # without inputs every session has the same balanced chance
        assert got["bare", h]["log_loss"] is None or got["bare", h]["log_loss"] == pytest.approx(np.log(2))
        assert got["bare", h]["auc"] in (None, 0.5)


def test_trials_without_outcomes_or_labels(spark, sf0001):
    prior, train, test = load_sessions(spark, sf0001)
    outcomes = read_table(spark, sf0001, "test_outcomes")
    for some in ((prior, train, test, outcomes.limit(0)), (prior, train.filter(f"{LABELS[120]} = 0"), test, outcomes), (prior.limit(0), train.limit(0), test, outcomes)):
        got = trials.compare_feature_sets(*some, {"default": trials.Trial()}).collect()
        assert sorted((r["trial"], r["horizon"], r["auc"], r["log_loss"]) for r in got) == [("default", h, None, None) for h in HORIZONS]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_season_weights_match_a_single_fit(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    (train, test), blocks = _blocks(spark, root)
    farmers = set(read_table(spark, root, "prior_sessions").toPandas()["farmer_name"].dropna())
    rows = [*train.to_dict("records"), *test.to_dict("records")]
    values = [_indicators([None if r[c] is None or r[c] != r[c] else r[c] for r in rows]) for c in BASELINE_CATEGORIES]
    known = np.array([[float(r["farmer_name"] in farmers)] for r in rows])
    x = np.hstack([blocks["month"], *values, known, blocks["topics"][:, 1:]])
    y = np.array([0.0] * len(train) + [1.0] * len(test))
    beta = newton_solution(x, y)
    p = 1 / (1 + np.exp(-x[: len(train)] @ beta[:-1] - beta[-1]))
    weight = p / (1 - p) / np.mean(p / (1 - p))
    got = shift.season_shift_weights(spark, root).toPandas().sort_values("ID")
    assert got["ID"].tolist() == train["ID"].tolist()
    assert np.allclose(got["p_test"], p, rtol=1e-6) and np.allclose(got["weight"], weight, rtol=1e-6)
    assert got["weight"].mean() == pytest.approx(1) and (got["weight"] > 0).all()


def test_season_weights_never_read_labels(spark, sf0001):
    prior, train, test = load_sessions(spark, sf0001)
    bare = [t.drop(*LABELS.values()) for t in (prior, train)]
    assert shift.resemblance_weights(*bare, test).count() == train.count()
    assert {r["weight"] for r in shift.resemblance_weights(prior, train, test.limit(0)).collect()} == {1.0}
