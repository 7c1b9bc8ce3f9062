"""Spark-native preparation, forecasting and backtesting of metered load series.

Operators are plain ``DataFrame -> DataFrame`` functions over many series at
once (``loadcast.operators``), built from column expressions
(``loadcast.functions``). ``loadcast.plans`` composes them into jobs over a
folder of tables, ``loadcast.sources`` reads and writes tables and text
exports, and ``loadcast.streaming`` runs the incremental forms.
"""

__version__ = "0.1.0"
