"""Statistical models of pay, mobility and departments. Fitting runs Spark jobs; scoring is lazy."""
