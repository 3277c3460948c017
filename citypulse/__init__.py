"""citypulse: transit and weather analytics on Spark.

The package turns landed vehicle polls, weather responses and timetable
feeds into a star schema, keeps hourly and daily KPIs current (in batch or
with Structured Streaming), checks data quality, relates usage to weather,
answers dashboard queries and forecasts next-day demand with Spark ML.

Layout:
    functions/  column expressions shared by the operators
    sources/    readers for landed tables, payloads, archives and CSV files
    operators/  DataFrame -> DataFrame transformations (dimensions, facts,
                KPIs, dashboards, quality rules, the forecast model)
    plans/      end-to-end jobs that read named tables from a folder, run
                operators and maintain the warehouse tables
    streaming/  Structured Streaming versions of the incremental jobs
"""

import sys

from pyspark import cloudpickle as _cloudpickle

# Python tasks (pandas UDFs, mapInPandas) carry this package's code with
# them, so executors need no installed copy of it.
_cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
