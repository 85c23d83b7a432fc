"""Feature binning for the tree models.

By default, MLlib bins each feature by quantiles, which puts a best seller in the same bin as every other
high-volume item. Quantities are therefore pre-binned on a logarithmic scale, in steps of about one per cent.
The scale is fixed rather than fitted to the data, and it absorbs the floating-point noise of distributed
sums, so the same history always gives the same model. Missing values get a dedicated bin.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.operators.features import DEMAND_FEATURES, MODEL_FEATURES, PRICE_FEATURES

STEPS_PER_LOG_UNIT = 100
MISSING_BIN = -100_000
CONTINUOUS_FEATURES = (*DEMAND_FEATURES, *PRICE_FEATURES)
FINE_BINNED_FEATURES = (*CONTINUOUS_FEATURES, "day_of_year")


def get_feature_encoding() -> list[str]:
    """Return the SQL expression for each feature. A model is saved with this encoding and is valid only with it."""
    return [
        f"coalesce(CAST({_bin_sql(name)} AS double), {MISSING_BIN})"
        for name in MODEL_FEATURES
    ]


def bin_features() -> Column:
    """Return the binned features as an array of doubles in `MODEL_FEATURES` order."""
    return F.expr(f"array({', '.join(get_feature_encoding())})")


def coarsen_bins(bins: Column, width: int) -> Column:
    """Coarsen the output of `bin_features` by mapping each fine bin to the midpoint of its group of `width` bins."""
    return F.array(
        *(
            (
                F.floor(bins[i] / width) * width + (width - 1) / 2
                if name in FINE_BINNED_FEATURES
                else bins[i]
            )
            for i, name in enumerate(MODEL_FEATURES)
        )
    )


def _bin_sql(name: str) -> str:
    if name not in CONTINUOUS_FEATURES:
        return name
    return f"try_cast(rint(signum({name}) * log1p(abs({name})) * {STEPS_PER_LOG_UNIT}) AS int)"
