"""shoplens: Spark jobs that clean raw online-shop exports and analyse sales.

The package reads the shop's raw customer, product, order and order-line tables,
repairs and validates them, stores the loaded tables and computes the sales
analyses, period reports, data-quality checks, sketches, mining jobs, models and
streaming jobs built on them.  Every job is a DataFrame plan; nothing is collected
to the driver except bounded parameters (quantile boundaries, one-row totals).
"""

__all__ = ["__version__"]
__version__ = "0.7.0"
