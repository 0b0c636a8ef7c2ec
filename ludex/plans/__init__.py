"""Query plans: DataFrame in, DataFrame out, no actions except where noted."""
