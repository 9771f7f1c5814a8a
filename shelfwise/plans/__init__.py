"""The named jobs. Each takes a SparkSession and the folder holding the tables
(plus keyword parameters with the business defaults) and returns a DataFrame.
Jobs that also write next tables put them under the shared checkpoint folder.
Where a job's result can be stated in SQL, the SQL sits beside it as a
constant, used by the tests as an independent check.
"""

import datetime as dt

# Default report day and clock of the jobs: the day of the extract, UTC midnight.
AS_OF = dt.date(2025, 7, 1)
NOW = dt.datetime(2025, 7, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
