"""tidewire: ship-radio (AIS) feed processing on Apache Spark.

Raw NMEA lines go in; cleaned, reassembled, decoded, paired and graded
records come out, together with dead letters for input that cannot be
decoded.  Every stage is a DataFrame-to-DataFrame function so the same
code serves batch jobs and Structured Streaming queries.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
