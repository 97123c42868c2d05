"""Builders of small raw tables for tests. All values are made up."""

from __future__ import annotations

QUOTE_SCHEMA = (
    "line_no bigint, file_name string, period string, source_code string, source_name string, "
    "destination_code string, destination_name string, firm_name string, firm_type string, "
    "payment_instrument string, access_point string, speed_actual string, cc2_lcu_amount double, "
    "cc2_denomination_amount double, cc2_lcu_code string, cc2_lcu_fee double, cc2_lcu_fx_rate double, "
    "cc2_fx_margin double, cc2_total_cost_pct double, inter_lcu_bank_fx double, transparent string, "
    "receiving_network_coverage string, pickup_method string, corridor string"
)


def quote_rows(spark, specs):
    """Price quotes with defaults for every column not given."""
    rows = []
    for s in specs:
        rows.append((
            s["line_no"], s.get("file_name", "survey_1.csv"), s.get("period", "2017_1Q"),
            s.get("source_code", "KEN"), "Sendland", s.get("destination_code", "UGA"), "Receiveland",
            "Firm", s.get("firm_type", "Bank"), "Cash", s.get("access_point", "Agent"), "Next day",
            s.get("amount", 100.0), 200.0, "KES", s.get("fee", 5.0), s.get("fx_rate", 1.5),
            s.get("margin", 2.0), s.get("cost", 7.0), s.get("bank_fx", 1.6), "yes", "Large", "Cash",
            "Sendland - Receiveland",
        ))
    return spark.createDataFrame(rows, QUOTE_SCHEMA)
