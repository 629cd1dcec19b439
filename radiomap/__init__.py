"""radiomap: radio-coverage analytics for low-power IoT networks on Apache Spark.

The package turns raw tracker frames, uplink message logs, time-series store
records and CSV survey exports into coverage grids, gateway rankings,
interpolated signal surfaces and GeoJSON map layers.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark's own operators, so the
same code serves batch tables and Structured Streaming.
"""

__version__ = "0.1.0"
