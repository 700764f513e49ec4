"""Jobs: functions of ``(spark, root)`` that read the warehouse folder at
``root`` and return a result DataFrame, storing tables where the job's
purpose is to write them."""
