"""Jobs that prepare text for training language models.

Filters, de-duplication, decontamination, scoring, tokenisation and archive
formats over tables of documents, web pages and conversations. Each module is
one job with its own interface; ``queries`` applies them to a folder of tables.
"""
