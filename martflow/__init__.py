"""A film-catalogue data lake on Spark, from raw service responses to a dimensional model."""
