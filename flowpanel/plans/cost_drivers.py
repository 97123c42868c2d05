"""Which features of a transfer service make it dearer than its competitors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowpanel.operators.regression import WithinSpec, fit_within_many
from flowpanel.plans.quotes import BASELINE_CATEGORY

MARKET_KEYS = ("year", "sender_code", "receiver_code", "denomination_amount")
ATTRIBUTES = (
    "firm_type", "payment_instrument", "access_category", "speed", "transparent", "network_coverage",
    "pickup_method",
)

DRIVER_SCHEMA = (
    "attribute string, value string, quotes bigint, estimate double, std_error double, n_obs bigint, df_resid bigint"
)


def cost_drivers(clean: DataFrame) -> DataFrame:
    """Effect of every attribute value on the total cost, against the attribute's
    baseline and within the same corridor, year and amount.

    One row per value among the quotes that have a cost and all attributes.
    The baseline has an estimate of 0; values that follow from the markets and
    earlier values have none. The number of values is small, since the survey
    offers them in lists.
    """
    market = F.to_json(F.struct(*MARKET_KEYS)).alias("market")  # leaves NULL keys out, so they are equal
    quotes = clean.dropna(subset=["total_cost_pct", *ATTRIBUTES]).select(market, "total_cost_pct", *ATTRIBUTES)
    values = F.inline(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in ATTRIBUTES]))
    counts = {(r[0], r[1]): r[2] for r in quotes.select(values).groupBy("attribute", "value").count().collect()}

    table, terms = [], {}
    for attribute in ATTRIBUTES:
        own = sorted(v for a, v in counts if a == attribute)
        others = attribute == "access_category" and BASELINE_CATEGORY in own
        for value in own:
            table.append((attribute, value))
            if value != (BASELINE_CATEGORY if others else own[0]):
                terms[attribute, value] = f"t{len(terms)}"
    if not table:
        return clean.sparkSession.createDataFrame([], DRIVER_SCHEMA)
    names = list(terms.values())
    flags = [(F.col(a) == F.lit(v)).cast("double").alias(t) for (a, v), t in terms.items()]
    spec = WithinSpec("cost_drivers", None, "total_cost_pct", names, names)
    (fit,) = fit_within_many(quotes.select("market", "total_cost_pct", *flags), "market", [spec], require_df=False)
    found = {t.term: (t.estimate, t.std_error) for t in fit.terms}
    rows = []
    for key in table:
        estimate, error = found[terms[key]] if key in terms else (0.0, None)
        if fit.df_resid <= 0:
            estimate, error = None, None
        rows.append((*key, counts[key], estimate, error, fit.n_obs, fit.df_resid))
    return clean.sparkSession.createDataFrame(rows, DRIVER_SCHEMA)
