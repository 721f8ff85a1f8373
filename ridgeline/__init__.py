"""ridgeline: batch and streaming analytics on Spark DataFrames.

Four families of jobs, each a chain of plain functions from DataFrames to
DataFrames so that Catalyst plans the whole chain at once:

* weather station statistics over a daily observation feed
  (:mod:`ridgeline.operators.stations`),
* token frequencies over text lines (:mod:`ridgeline.operators.words`),
* link extraction from an HTML page dump (:mod:`ridgeline.operators.links`)
  and graph profiling (:mod:`ridgeline.operators.graph`),
* graph ranking with sparse matrix-vector products
  (:mod:`ridgeline.operators.matrix`, :mod:`ridgeline.operators.ranking`).

Readers and writers for the line formats live in :mod:`ridgeline.sources`,
whole jobs runnable from the command line in :mod:`ridgeline.plans`, and
continuously running variants in :mod:`ridgeline.streaming`.
"""

__version__ = "0.1.0"
