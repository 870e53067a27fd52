"""motorlake: PySpark jobs that load, clean, check and summarize CSV exports
of vehicle classified ads."""

__version__ = "0.1.0"
