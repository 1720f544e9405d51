"""Operators for preparing language-model training data, each run as a distributed Spark job."""
