"""The study's own steps, composed from the generic operators: matrices,
indicators, price quotes, the regional panel, reports, models, incremental
stores and the whole-study job."""
