"""Jobs: each function reads the tables of one folder and returns a DataFrame.

Every job takes ``(spark, folder)`` where ``folder`` holds the input tables
as Parquet (``catalog_lines``, ``corpus_lines``, ``score_lines``,
``brand_lines``, ``lexicon_lines``, ``taxonomy``).  Outputs that a job must
write (corpora, dictionaries, models, CSV exports, quarantine tables) go
under the session's shared checkpoint directory, see :mod:`.workspace`.
"""
