"""DataFrame operators: profiling, cleaning, derived columns, quality checks, repairs, analyses,
exploration, model features and models, warehouse helpers, and skew-safe ordered windows."""
