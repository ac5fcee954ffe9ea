"""Named queries over a dataset folder.

Every public function in ``reports``, ``batch_jobs``, ``streams`` and ``models`` takes
``(spark, data_dir)`` and returns a DataFrame. The dataset is read-only: a query that runs a job points
it at new output locations in the shared scratch folder and returns the job's output. ``sql`` contains
the reference SQL that the tests compare the query results against.
"""
