"""starlog: rating-log analytics on Apache Spark.

Cleans user-movie rating logs and catalogue deliveries, derives release,
genre and age features, profiles rating distributions, and fits, tunes and
compares rating predictors (regularized additive effects and matrix
factorization) as distributed DataFrame and MLlib jobs.
"""

__all__ = ["session"]
