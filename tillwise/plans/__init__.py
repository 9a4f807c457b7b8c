"""Job and report entry points. Each takes a SparkSession and an input folder and returns a DataFrame.

`folder` contains the raw input data. Reports that need only the star schema also accept a processed folder.
Jobs that write data take an `output` folder, which defaults to a new folder under `spark.checkpoint.dir`.
"""
