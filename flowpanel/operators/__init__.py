"""Generic DataFrame operators: aggregates with explicit missing-value rules,
exact pivots, null-safe joins, ranks, profiles, panel statistics and
fixed-effects least squares. None of them knows about remittances."""
