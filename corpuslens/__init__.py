"""corpuslens: book-corpus analysis as Spark DataFrame jobs.

Every operator takes and returns a lazy DataFrame built from Spark's own
functions, so Catalyst can push filters and prune columns down to the scan.
"""

__version__ = "0.1.0"
