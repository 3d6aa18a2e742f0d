"""Loading, validating and reshaping academic records with Spark.

Raw CSV lines become typed operational tables under declared keys and
references; integrity jobs check those rules over whole tables; warehouse jobs
reshape the operational model; analytics and streaming jobs summarize it.
"""
