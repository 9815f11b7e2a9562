"""Operators for preparing language-model training text on Spark: language identification,
exact and near duplicates, licence notices, personal data, tokenising, scoring and mixing.
Each module holds one operator on DataFrames; ``queries`` applies them to whole tables."""
