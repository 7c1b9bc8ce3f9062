"""Jobs: each reads the tables of a data folder, runs one pipeline and returns a DataFrame.

Every job takes ``(spark, base)``, where ``base`` is the folder holding the
``<table>.parquet`` inputs. Jobs that persist results write below
``loadcast.session.output_root``.
"""
