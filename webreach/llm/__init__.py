"""Jobs that prepare web text for training language models.

Each module holds one operator that works on DataFrames of documents or pages,
together with the report that applies it to a folder of tables.
"""
