"""wavelens: harmonize, profile and compare yearly developer-survey waves on Spark.

Every job is a DataFrame plan: raw exports are typed and renamed, the waves are
projected onto one fact table by declarative per-wave rules, and the analyses
are aggregations over that table. See README.md for the list of jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
