"""fraudlens: card-transaction fraud analytics on Spark.

Composable DataFrame jobs that clean and pseudonymise a raw card feed, derive
risk features and a rule score, build and check a star schema, answer the
fraud reports, evaluate and publish model scores, and train, explain and apply
MLlib classifiers.
"""
