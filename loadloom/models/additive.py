"""Least-squares fit of additive week, weekday and time-of-day effects."""

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loadloom.functions.calendar import SLOT_COLUMNS


def _fit_slots(slots: pa.Table) -> pa.Table:
    week, weekday, hour, minute, count, mean = (
        slots[name].to_numpy() for name in (*SLOT_COLUMNS, "n_loads", "baseline")
    )
    effect_indices, n_levels = [], 0
    for factor in (week, weekday, hour * 60 + minute):
        levels, index = np.unique(factor, return_inverse=True)
        effect_indices.append(index + n_levels)
        n_levels += levels.size
    crosstabs = (
        np.bincount(a * n_levels + b, count, n_levels * n_levels)
        for a, b in product(effect_indices, effect_indices)
    )
    gram = sum(crosstabs).reshape(n_levels, n_levels)
    totals = sum(
        np.bincount(indices, count * mean, n_levels) for indices in effect_indices
    )
    # The system is rank-deficient, but every solution gives the same fitted values at the observed slots.
    scale = 1 / np.sqrt(gram.diagonal())
    effects = (
        scale
        * np.linalg.lstsq(gram * np.outer(scale, scale), totals * scale, rcond=1e-12)[0]
    )
    return slots.drop_columns("baseline").append_column(
        "fitted_mw", [sum(effects[indices] for indices in effect_indices)]
    )


def fit_additive_effects(profile: DataFrame) -> DataFrame:
    """Replace the `baseline` of a seasonal profile with `fitted_mw`, the sum of each slot's three effects.

    Count-weighted slot means give the same fit as the raw loads. Each task therefore only needs a series'
    profile, whose size is bounded by the number of calendar slots regardless of the number of loads.
    """
    slots = profile.select("series", *SLOT_COLUMNS, "n_loads", "baseline")
    return slots.groupBy("series").applyInArrow(
        _fit_slots, slots.withColumnRenamed("baseline", "fitted_mw").schema
    )
