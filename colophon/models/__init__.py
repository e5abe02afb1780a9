"""Spark ML jobs: a bot-visitor classifier and a learned traffic expectation."""
