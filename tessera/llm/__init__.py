"""Training-data operators: deduplication, decontamination, extraction, tokenising, filtering.

Nothing outside this package imports it. Operators take DataFrames and column values, never
data-folder names; ``queries`` holds the functions of ``(spark, data_dir)``.
"""
