"""Operations on text corpora for training data: language, tokens, duplicates, personal data, packing.

Each module holds one operation, usable on any DataFrame.  Text passes through Python
only in Arrow batches inside tasks; Spark partitions, shuffles and joins the rest.
"""
