"""Statistical models of demand, each fitted for all cities or series in one Spark plan."""
