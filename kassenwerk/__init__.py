"""kassenwerk: a Spark-native warehouse for dirty point-of-sale extracts.

The package turns delivered sales export files into an auditable star schema:

* ``sources``      read the landing folder and the warehouse tables;
* ``functions``    column expressions (text cleaning, parsing, hashing, keys);
* ``operators``    table jobs: landing, cleansing, staging, dimensions, serving,
                   profiling and quality checks;
* ``plans``        the layered warehouse plan and the load pipeline that writes it;
* ``streaming``    continuous landing with Structured Streaming.

Every job is a function from DataFrames to a DataFrame, built from Spark's
built-in expressions so Catalyst can prune, push down and fuse the work.
"""

__version__ = "0.1.0"
