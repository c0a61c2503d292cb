"""contrail: flight cancellation and delay prediction as Spark jobs.

The package turns landed flight records into model-ready tables, trains
random forest and logistic regression classifiers with Spark MLlib, scores
held-out and upcoming flights, and evaluates logged predictions with
confusion cells and accuracy.  Everything is expressed with the DataFrame
API so Catalyst plans it and the work grows across a cluster with the data.

Layout:

* ``contrail.sources``   - reading flight tables and raw export lines
* ``contrail.functions`` - reusable column expressions
* ``contrail.operators`` - DataFrame-to-DataFrame steps (dedup, checks, evaluation)
* ``contrail.plans``     - formula encoding, model training and scoring
* ``contrail.streaming`` - restartable streaming versions of the ingest jobs
* ``contrail.jobs``      - one function per named job, taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
