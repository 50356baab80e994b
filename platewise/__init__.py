"""Nutrition analytics on Spark: meal-photo analyses, a verified food catalog, calorie logs,
favorites, body profiles and the reports built from them, computed for all users at once."""

__version__ = "0.1.0"
