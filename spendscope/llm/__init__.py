"""Preparation of text corpora for training language models.

Each module is one operator on Spark DataFrames:

* ``extraction``       main text of web pages
* ``sharding``         shards of near-equal bytes by histogram sort
* ``licences``         licence notices and texts inside documents
* ``packing``          sequences of several lengths packed by best fit
* ``quality``          quality rules with guaranteed limits on false rejection
* ``decontamination``  benchmark passages in training text, tolerating changed words
* ``token_shards``     token ids in compressed, searchable files
* ``line_dedup``       lines that many documents share
* ``near_duplicates``  groups of near-equal documents
* ``mixing``           windows that each hold the same mixture of sources
* ``ranked_search``    the best documents for each of many queries
* ``turns``            the order of turns in conversations of any length
* ``turn_repair``      cheapest repairs of broken conversations
* ``chat``             conversations as training text with a loss mask

``queries`` applies them to a folder of tables.
"""
