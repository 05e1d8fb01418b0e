"""End-to-end jobs over a survey data folder.  Every job takes (spark, data_dir) and returns a
DataFrame; jobs that persist results write under an explicit path or the session's shared
folder (``spark.checkpoint.dir``)."""
