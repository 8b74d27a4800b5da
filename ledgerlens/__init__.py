"""ledgerlens: product-analytics jobs expressed as Spark DataFrame plans.

The package turns raw event logs, sessions, orders, marketing spend, listings and
funding exports into the reports a product-analytics team runs every day:
engagement, cohorts and unit economics, funnels, RFM and clustering, A/B-test
statistics, listing-market reports and funding reports.

Layout
------
sources    declared schemas and readers for the input tables
functions  column expressions: rounding, calendar periods, binning, test statistics
operators  reusable DataFrame -> DataFrame building blocks
plans      the reports, one function per report taking (spark, base_dir)
streaming  incremental versions of some reports, driven by Structured Streaming
"""

import sys

from pyspark import cloudpickle

# Tasks carry this package's code with them, so that executors need only the third-party libraries.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
