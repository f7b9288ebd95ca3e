"""Jobs over the project's tables.

Each job takes a SparkSession and the folder holding the tables, reads the
tables it needs and returns the result as a DataFrame.  Jobs with side effects
(tables, checkpoints, exports) write below the session's shared work folder.
Where a job's result can be stated in SQL, a constant named ``*_SQL`` next to
the job states it over views named like the tables; the tests compare both.
"""
