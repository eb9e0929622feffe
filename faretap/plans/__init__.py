"""Jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding the input tables as Parquet, one
``<name>.parquet`` file or folder per table: ``bus_taps``, ``shelter_taps``,
``bus_assignments``, ``routes``, ``shelter_corridors`` and, for the stored
report jobs, ``prior_card_type_report``.
"""
