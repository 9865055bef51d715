"""Operators that prepare web text for training language models.

Each module holds one operator as functions from DataFrames to DataFrames:
``bpe`` (token ids and back), ``language`` (language of a text), ``line_dedup``
(repeated passages), ``fingerprints`` (winnowed document fingerprints),
``near_dedup`` (similar documents), ``main_text`` (article text of web pages),
``token_files`` (packed token files), ``exact_dedup`` (equal documents),
``web_archive`` (zipped web archives), ``packing`` (fixed-length training
sequences), ``token_counts`` (cached numbers of tokens), ``conversation_repair``
(sound turns) and ``collocations`` (phrases of words that belong together). ``queries`` applies them to the tables of a folder.
"""
