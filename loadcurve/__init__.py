"""Smart-meter load-curve analytics on Spark.

Half-hourly household power readings go in; fleet profiles, per-meter
behaviour features, primary/secondary residence segments, classifiers,
per-meter daily forecasts and scored synthetic profiles come out. Every
step is a DataFrame-in, DataFrame-out operator, and the ``plans`` package
chains them into the jobs a data team schedules.
"""

from loadcurve.session import checkpoint_dir, use_utc

__all__ = ["checkpoint_dir", "use_utc"]
