"""Entity history and multi-horizon target encoding.

A farmer's, trainer's or group's historical adoption rate at horizon h is the mean of the h label
over the labelled prior sessions with that key (nulls skipped, repeated rows counted, keys compared
exactly). Sessions whose key is null, unseen, or whose rate is null fall back to the global rate.

The history is aggregated before it is joined, so every join is many-to-one against a table with
one row per key. Partial aggregation runs map-side, so a hot key (one trainer giving a tenth of
all sessions) is combined before the shuffle. The global rates are one row and are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.schema import ENTITIES, HORIZONS, LABELS, TAGS


def rate_name(entity: str, h: int) -> str:
    return f"{entity}_{TAGS[h]}_rate"


def entity_rows(sessions: DataFrame, entities: Sequence[tuple[str, str]] = ENTITIES, keep: Sequence[str] = ()) -> DataFrame:
    """One row per (session, entity): columns ``entity``, ``key`` plus ``keep`` columns."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(e).alias("entity"), F.col(c).cast("string").alias("key")) for e, c in entities])
    ).alias("_pair")
    return sessions.select(*keep, pairs).select(*keep, "_pair.entity", "_pair.key")


def label_counts(labels: Sequence[str] | None = None) -> list:
    """Aggregates n_h (known labels) and pos_h (positives) per horizon, in that order."""
    out = []
    for h in HORIZONS:
        y = F.col(LABELS[h])
        out.append(F.count(y).alias(f"n_{TAGS[h]}"))
        out.append(F.sum(F.when(y == 1, 1).otherwise(0)).cast("long").alias(f"pos_{TAGS[h]}"))
    return out


def label_means() -> list:
    return [F.avg(F.col(LABELS[h]).cast("double")).alias(f"rate_{TAGS[h]}") for h in HORIZONS]


def entity_history(prior: DataFrame, entities: Sequence[tuple[str, str]] = ENTITIES) -> DataFrame:
    """``entity, key, sessions, rate_07, rate_90, rate_120`` over prior rows with a non-null key."""
    rows = entity_rows(prior, entities, keep=[LABELS[h] for h in HORIZONS])
    return (
        rows.filter(F.col("key").isNotNull())
        .groupBy("entity", "key")
        .agg(F.count(F.lit(1)).alias("sessions"), *label_means())
    )


def global_rates(prior: DataFrame) -> DataFrame:
    """One row: ``rows`` and the mean of each label over all prior rows where it is known."""
    return prior.agg(F.count(F.lit(1)).alias("rows"), *label_means())


def _history_for(prior: DataFrame, key_col: str, entity: str, with_count: bool) -> DataFrame:
    aggs = [F.avg(F.col(LABELS[h]).cast("double")).alias(rate_name(entity, h)) for h in HORIZONS]
    if with_count:
        aggs = [F.count(F.lit(1)).alias(f"{entity}_prior_count")] + aggs
    return prior.filter(F.col(key_col).isNotNull()).groupBy(F.col(key_col).alias(f"_k_{entity}")).agg(*aggs)


def target_encode(
    sessions: DataFrame,
    prior: DataFrame,
    entities: Sequence[tuple[str, str]] = ENTITIES,
    count_entity: str = "farmer",
) -> DataFrame:
    """Add ``<entity>_prior_count`` (for ``count_entity``) and ``<entity>_<h>_rate`` columns.

    Only prior labels are read: the session table's own labels never influence its features.
    """
    g = global_rates(prior).select(*[F.col(f"rate_{TAGS[h]}").alias(f"_g_{TAGS[h]}") for h in HORIZONS])
    out = sessions
    for entity, key_col in entities:
        hist = _history_for(prior, key_col, entity, with_count=entity == count_entity)
        out = out.join(hist, out[key_col] == hist[f"_k_{entity}"], "left").drop(f"_k_{entity}")
    out = out.crossJoin(F.broadcast(g))
    fills = {}
    for entity, _ in entities:
        if entity == count_entity:
            fills[f"{entity}_prior_count"] = F.coalesce(F.col(f"{entity}_prior_count"), F.lit(0)).cast("long")
        for h in HORIZONS:
            fills[rate_name(entity, h)] = F.coalesce(F.col(rate_name(entity, h)), F.col(f"_g_{TAGS[h]}"))
    return out.withColumns(fills).drop(*[f"_g_{TAGS[h]}" for h in HORIZONS])


def encoding_columns(entities: Sequence[tuple[str, str]] = ENTITIES, count_entity: str = "farmer") -> list[str]:
    """Feature names in the order h-major, entity-minor, after the prior count."""
    return [f"{count_entity}_prior_count"] + [rate_name(e, h) for h in HORIZONS for e, _ in entities]


def tag_sessions(train: DataFrame, test: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Stack train (``is_train`` 1) and test (0) by column name; missing columns become null."""
    a = train.withColumn("is_train", F.lit(1))
    b = test.withColumn("is_train", F.lit(0))
    if columns is not None:
        a = a.select("is_train", *columns)
        b = b.select("is_train", *columns)
    return a.unionByName(b, allowMissingColumns=True)
