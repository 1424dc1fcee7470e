"""Jobs: each function takes (spark, folder of source tables) and returns the
job's result DataFrame, writing its tables to the run's workspace."""
