"""Profile, clean, warehouse and analyse hospital admissions on Apache Spark."""

__version__ = "0.1.0"
