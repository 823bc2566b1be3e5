"""grantlens: research-topic trends over grant awards, built on Spark DataFrames.

The library loads raw award, abstract and tagger exports, keeps the typed award,
abstract, tag and batch tables current, and derives how the share of awards
carrying each concept changes from one fiscal year to the next.

Layout:

* ``functions``  column expressions (parsing, cleaning, text normalisation)
* ``sources``    readers for raw tables, tagger lines and catalog pages
* ``operators``  reusable DataFrame operators (latest row per key, paging, ranks)
* ``plans``      the jobs and queries, each a function of DataFrames
* ``streaming``  Structured Streaming versions of the incremental loads
* ``runs``       one function per job or query taking ``(spark, data_dir)``
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
