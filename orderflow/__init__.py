"""orderflow: batch ELT and sales forecasting written as Spark DataFrame jobs.

The package loads landed CSV objects, profiles and cleans them per file, merges
order feeds whose schemas differ, enriches them from lookup tables, publishes
warehouse tables and views, and forecasts daily sales with an additive model or
tree ensembles.  Every step is a lazy DataFrame transformation; the driver only
handles metadata such as file listings and catalog entries.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
