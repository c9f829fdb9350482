"""Preparing text corpora for language-model training.

Operators take and return DataFrames of documents (``doc_id``, ``text``) or web
pages. Each module holds one operator, its general interface and the job that
runs it over a folder of tables:

* ``toxicity`` -- learned weighted lexicon with exception phrases.
* ``quality`` -- threshold rules as one native projection.
* ``token_files`` -- token ids in binary shards with a keyed index.
* ``pieces`` -- SentencePiece encoding and decoding as a weighted transducer.
* ``passages`` -- long passages repeated word for word.
* ``near_duplicates`` -- MinHash and connected components.
* ``language_model`` -- Kneser-Ney scores.
* ``html_text`` -- main text of web pages.
* ``decontamination`` -- passages shared with benchmark items.
* ``line_duplicates`` -- near-repeated lines.
* ``url_rules`` -- allow and block lists for URLs.
* ``phrases`` -- collocations of each language.
* ``vector_codes`` -- vectors compressed to the entries of learned codebooks.

Shared tools: ``words`` (word hashes and rolling windows), ``shared`` (files in
shared storage), ``chunks`` (documents in numbered chunks and counting of
hashes over all of them).
"""
